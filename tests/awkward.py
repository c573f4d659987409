"""Small source tables covering the edge cases that the schemas and keys allow.

All data is synthetic, including the names, RUNs and deliberately corrupted text.
Values cluster around rule boundaries, any non-key column may be null, and rows are redelivered.
Keys are skewed: one card, customer, loan, patient and administrator each account for a third of
their table.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from cuadre.sources.schemas import CUSTOMER_NAMES, EMPLOYEE_NAMES, PERSON_NAMES, TABLES

NAMES = (
    *(
        "Ana",
        "ana ",
        "ÁNA",
        "Li",
        "L",
        "",
        " ",
        "Muñoz",
        "Mu\ufffdoz",
        "Muüoz",
        "Munoz",
    ),
    *(
        "Pe\ufffda",
        " Pe\ufffda",
        "Orme\ufffdo",
        "Acu\ufffda",
        "Núñez",
        "N\ufffdñez",
        "Nùñez",
    ),
    *(
        "N\ufffd\ufffdez",
        "Jose\u0301",
        "\tSoto\u00a0",
        "𝒜da",
        "\ufffdda",
        "De la Fuente " * 5,
    ),
)
CHECKS = ("1", "k", "K", "0", "")
AMOUNTS = (
    -100_001,
    -50,
    0,
    50,
    99_999,
    100_000,
    150_025,
    200_001,
    500_000,
    700_001,
    9_999_999_999,
)
DAYS = (
    *(date(2024, 1, 31), date(2024, 2, 28), date(2024, 2, 29), date(2024, 12, 31)),
    *(date(2025, 1, 1), date(2025, 1, 29), date(2025, 2, 28), date(2025, 3, 30)),
    *(date(2025, 6, 15), date(2025, 11, 28), date(2025, 12, 31), date(2026, 1, 1)),
    *(
        date(2026, 1, 15),
        date(2026, 6, 1),
        date(2026, 6, 30),
        date(2026, 7, 1),
        date(2026, 12, 31),
    ),
)
MINUTES = (0, 0, 1, 30, 31, 60, 61, 600, 1409, 1410, 1439)
BIRTHS = (
    date(1900, 1, 1),
    date(1956, 2, 29),
    date(1960, 3, 1),
    date(1990, 5, 5),
    date(2058, 7, 9),
)
PERIODS = (
    *(202412, 202501, 202503, 202504, 202511, 202512, 202513, 202600),
    *(202601, 202602, 202603, 202604, 202605, 202606, 2605, 52026, -202605),
)
CODE_LISTS = {
    "tipo_cliente": (
        "Independiente de oficio sin local fijo",
        "dueña",
        "Pensión",
        "TERCERA",
        None,
    ),
    "credito": ("Consumo hipotecario", "de consumo", "AUTOMOTRIZ", "Automóvil", None),
    "tipo_transaccion_tarjeta": (
        *(
            "Supermercado",
            "Compra con avance",
            "avance",
            "Súper Avance",
            " SUPER avance",
        ),
        *("Avance con un nombre tan largo que corta súper", None),
    ),
    "estado_civil": (
        "casada",
        "Acuerdo de unión",
        "Soltero",
        "VIUDA",
        " Separado",
        "Otro",
        None,
    ),
    "especialidad": (
        "Dermatolog\ufffda",
        " medicina general",
        "Fisiatría",
        "Geriatría " * 4,
        None,
    ),
    "correccion_especialidad": ("Dermatología", " medicina general", None),
    "unidad": (
        "Cirug\ufffda",
        "Atención adulto ",
        "Oncológica",
        "Área " * 12,
        "x",
        None,
    ),
    "correccion_unidad": ("Cirugía",),
    "cargo": (None,),
    "correccion_cargo": ("Médico", "Sin destino"),
}
BAND_LISTS = {
    "tramo_aporte_sbif": (
        *(
            (-200_000, -1, "1"),
            (0, 100_000, "1"),
            (100_000, 200_000, "2"),
            (100_000, 100_000, "9"),
        ),
        *(
            (500_000, 500_000, None),
            (700_001, 9_999_999_999, "3.125"),
            (9, 1, "5"),
            (0, None, "7"),
        ),
    ),
    "porc_descto_3ra_edad": (
        *(
            (30, 40, "-5"),
            (65, 70, "6.5"),
            (69, 69, "12.25"),
            (60, 130, None),
            (None, 200, "50"),
        ),
    ),
}


class _RowGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.runs = [12_345_678, 123_456_789, 999_999, 1_000_000, 7, 9_876_543_210]
        self.runs += self.random.sample(range(2_000_000, 30_000_000), 54)

    def hot(self, values):
        """Simulate a hot key: return the first value a third of the time, else a random one."""
        return values[0] if self.random.random() < 1 / 3 else self.pick(values)

    def code(self, list_name: str) -> int:
        """Return a random code from the list, or occasionally the first out-of-range code."""
        return self.random.randint(1, len(CODE_LISTS[list_name]) + 1)

    def moment(self) -> datetime:
        midnight = datetime.combine(self.pick(DAYS), datetime.min.time())
        return midnight + timedelta(minutes=self.pick(MINUTES))

    def row(self, required: dict, **nullable) -> dict:
        return required | {
            name: v for name, v in nullable.items() if self.random.random() > 0.06
        }

    def names(self, columns) -> dict:
        use_small_pool = self.random.random() < 0.6
        return {
            name: self.pick(NAMES[:4] if use_small_pool else NAMES) for name in columns
        }

    def catalogo(self):
        for list_name, names in CODE_LISTS.items():
            for code, name in enumerate(names, start=1):
                yield {"tabla": list_name, "codigo": code, "nombre": name}
        for list_name, bands in BAND_LISTS.items():
            for code, (lower, upper, percent) in enumerate(bands, start=1):
                band = {
                    "desde": lower,
                    "hasta": upper,
                    "porcentaje": percent and Decimal(percent),
                }
                yield {"tabla": list_name, "codigo": code} | band

    def cliente(self):
        yield {
            "nro_cliente": 0,
            "numrun": self.runs[0],
            "dvrun": "k",
            "cod_tipo_cliente": 2,
        }
        for customer_id, run in enumerate(self.runs[1:40], start=1):
            yield self.row(
                {"nro_cliente": customer_id, "numrun": run},
                dvrun=self.pick(CHECKS),
                cod_tipo_cliente=self.code("tipo_cliente"),
                **self.names(CUSTOMER_NAMES),
            )

    def credito_cliente(self):
        for loan_id in range(60):
            columns = {
                "nro_cliente": self.owner(loan_id),
                "cod_credito": self.hot(range(1, 7)) if loan_id else 1,
                "monto_solicitado": self.pick((*AMOUNTS, 1_000_000, 3_000_000)),
                "fecha_solic_cred": self.pick(DAYS),
                "fecha_otorga_cred": self.pick(DAYS),
            }
            key = {"nro_solic_credito": loan_id}
            yield self.row(key, **columns) if loan_id else key | columns

    def owner(self, loan_id: int) -> int:
        return 0 if loan_id % 3 == 0 else loan_id * 7 % 43

    def cuota_credito_cliente(self):
        for loan_id in [*range(55), 99]:
            count = self.random.randint(1, 8)
            numbers = (
                self.random.sample(range(-1, 9), count)
                if loan_id
                else range(1, 15_000, 101)
            )
            for number in numbers:
                yield self.row(
                    {"nro_solic_credito": loan_id, "nro_cuota": number},
                    fecha_venc_cuota=self.pick(DAYS),
                    valor_cuota=self.pick((*AMOUNTS, 49, 100, 100_100)),
                    fecha_pago_cuota=self.pick((*DAYS, None, None, None)),
                    monto_pagado=self.pick(AMOUNTS),
                    saldo_por_pagar=self.pick((0, 5)),
                    cod_forma_pago=1,
                )

    def solicitud(self):
        for request_id in range(400):
            run = self.hot(self.runs)
            loan_id = self.hot(range(62))
            raw_run_inputs = (
                *(
                    f"{run}-k",
                    f"{run}K",
                    f" {run:,} - 1".replace(",", "."),
                    f"00{run}0",
                ),
                *(f"{run}\n", f"{run}-1\n", f"\t{run}-1", "１２-3", "", "-", "7"),
                *(' a;"b"\\\r\n#c\\', '""', "\r", "\\N", "\ufeffx"),
            )
            kind = self.pick(("PREMIO", "POSTERGACION", "POSTERGACION", "premio"))
            yield self.row(
                {
                    "id_solicitud": request_id,
                    "fecha_solicitud": self.moment(),
                    "tipo": kind,
                },
                run_ingresado=self.hot(raw_run_inputs),
                nro_cliente=self.owner(loan_id) + (self.random.random() < 0.1),
                nro_solic_credito=loan_id,
                cuotas_postergar=self.pick((1, 1, 1, 1, 2, 2, 0, -1, 999_999)),
            )

    def tarjeta_cliente(self):
        yield {"nro_tarjeta": 0, "numrun": self.runs[0]}
        for card_id in range(1, 70):
            yield self.row({"nro_tarjeta": card_id}, numrun=self.hot(self.runs[:44]))

    def transaccion_tarjeta_cliente(self):
        for txn_id in range(1500):
            card_id = self.hot(range(73))
            yield self.row(
                {
                    "nro_tarjeta": card_id,
                    "nro_transaccion": txn_id,
                    "fecha_carga": self.moment(),
                },
                fecha_transaccion=self.moment(),
                cod_tptran_tarjeta=self.code("tipo_transaccion_tarjeta"),
                monto_transaccion=self.pick(AMOUNTS[:-1] if card_id else AMOUNTS),
                monto_total_transaccion=self.pick(AMOUNTS),
            )

    def empleado(self):
        employee_ids = [90, 105, 1_277, *self.random.sample(range(100, 900, 10), 50)]
        for employee_id, run in zip(employee_ids, self.runs):
            yield self.row(
                {"id_emp": employee_id, "numrun_emp": run},
                dvrun_emp=self.pick(CHECKS[1:3] * 4 + CHECKS),
                sueldo_base=self.hot((450_000, 450_000, 0, -1_234, 1_001)),
                fecha_nac=self.pick(BIRTHS),
                fecha_contrato=self.pick(
                    (date(2016, 1, 15), date(2016, 1, 16), *DAYS[-8:])
                ),
                id_estado_civil=self.hot(range(1, 9)),
                telefono=self.pick((987_654_321, 3_511, -12, -987_654_321)),
                uni_id=self.code("unidad"),
                **self.names(EMPLOYEE_NAMES),
            )

    def persona(self):
        for run in [*self.runs[:30], *self.runs[35:], *range(100, 160)]:
            yield self.row(
                {"numrun": run},
                dv_run=self.pick(CHECKS),
                fecha_nacimiento=self.pick(BIRTHS),
                **self.names(PERSON_NAMES),
            )

    def atencion(self):
        for visit_id in range(900):
            yield self.row(
                {"ate_id": visit_id},
                pac_run=self.hot(self.runs),
                esp_id=self.code("especialidad"),
                med_run=self.hot([self.runs[-1], *[self.runs[0]] * 40, *self.runs]),
                fecha_atencion=self.moment(),
                costo=self.pick(AMOUNTS),
                fecha_venc_pago=self.moment(),
                fecha_pago=self.moment(),
            )

    def flats(self) -> list[dict]:
        return [
            {"id_edif": max(flat - 25, 0) // 3, "nro_depto": flat} for flat in range(40)
        ]

    def gasto_comun(self):
        for flat in self.flats():
            for period in self.random.sample(PERIODS, 14):
                yield self.row(
                    flat | {"anno_mes_pcgc": period},
                    nombre_edif=self.pick(NAMES),
                    numrun_adm=self.hot(self.runs),
                    numrun_rpgc=self.hot(self.runs[flat["nro_depto"] :][:3]),
                    fecha_desde_gc=self.pick(DAYS),
                    fecha_hasta_gc=self.pick(DAYS),
                    fecha_pago_gc=self.pick(DAYS),
                    monto_total_gc=self.pick(AMOUNTS[:-1]),
                    multa_gc=self.pick((None, 0, -5, 7_000)),
                )

    def pago_gasto_comun(self):
        for _ in range(700):
            flat = self.hot([*self.flats(), {"id_edif": 77, "nro_depto": 1}])
            yield self.row(
                flat
                | {"anno_mes_pcgc": self.pick(PERIODS), "fecha_carga": self.moment()},
                fecha_cancelacion=self.pick(DAYS),
                monto_cancelado=self.pick(AMOUNTS[:-1]),
            )


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    """Generate shuffled rows for every table, with duplicates in tables that allow redelivery."""
    generator, tables = _RowGenerator(seed), {}
    for name, spec in TABLES.items():
        rows = list(getattr(generator, name)())
        if spec.redelivered:
            rows += [generator.hot(rows) for _ in range(len(rows) // 3)]
        generator.random.shuffle(rows)
        tables[name] = rows
    return tables

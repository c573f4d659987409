"""The declared schema and key of every source table."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LONG = LongType()
_STRING = StringType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()
_PERCENT = DecimalType(7, 4)

# Columns that may also be stored as scale-0 decimals up to this precision, without losing digits.
WIDE_DECIMAL_TYPES = {"nro_tarjeta": DecimalType(30, 0)}


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and its primary ``key``, if it has one.

    Rows with the same key are duplicates. Only ``redelivered`` tables may contain duplicates.
    """

    schema: StructType
    key: tuple[str, ...]
    redelivered: bool = False


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


TRANSACTION_KEY = ("nro_tarjeta", "nro_transaccion")
INSTALMENT_KEY = ("nro_solic_credito", "nro_cuota")
FLAT_KEY = ("id_edif", "nro_depto")
PERIOD = "anno_mes_pcgc"
BILL_KEY = (PERIOD, *FLAT_KEY)

# Tables that can be partitioned by month, mapped to the date or period column to partition on.
MONTH_PARTITION_COLUMNS = {
    "transaccion_tarjeta_cliente": "fecha_transaccion",
    "atencion": "fecha_atencion",
    "gasto_comun": PERIOD,
    "pago_gasto_comun": PERIOD,
}

# First name, middle name, paternal surname and maternal surname columns of each person table.
CUSTOMER_NAMES = ("pnombre", "snombre", "appaterno", "apmaterno")
EMPLOYEE_NAMES = ("pnombre_emp", "snombre_emp", "appaterno_emp", "apmaterno_emp")
PERSON_NAMES = ("pnombre", "snombre", "apaterno", "amaterno")

TABLES = {
    "catalogo": TableSpec(
        _build_schema(
            tabla=_STRING,
            codigo=_LONG,
            nombre=_STRING,
            desde=_LONG,
            hasta=_LONG,
            porcentaje=_PERCENT,
        ),
        key=("tabla", "codigo"),
    ),
    "cliente": TableSpec(
        _build_schema(
            nro_cliente=_LONG,
            numrun=_LONG,
            dvrun=_STRING,
            **dict.fromkeys(CUSTOMER_NAMES, _STRING),
            cod_tipo_cliente=_LONG,
        ),
        key=("nro_cliente",),
    ),
    "credito_cliente": TableSpec(
        _build_schema(
            nro_solic_credito=_LONG,
            nro_cliente=_LONG,
            cod_credito=_LONG,
            monto_solicitado=_LONG,
            fecha_solic_cred=_DATE,
            fecha_otorga_cred=_DATE,
        ),
        key=("nro_solic_credito",),
    ),
    "cuota_credito_cliente": TableSpec(
        _build_schema(
            nro_solic_credito=_LONG,
            nro_cuota=_LONG,
            fecha_venc_cuota=_DATE,
            valor_cuota=_LONG,
            fecha_pago_cuota=_DATE,
            monto_pagado=_LONG,
            saldo_por_pagar=_LONG,
            cod_forma_pago=_LONG,
        ),
        key=INSTALMENT_KEY,
    ),
    "solicitud": TableSpec(
        _build_schema(
            id_solicitud=_LONG,
            fecha_solicitud=_TIMESTAMP,
            tipo=_STRING,
            run_ingresado=_STRING,
            nro_cliente=_LONG,
            nro_solic_credito=_LONG,
            cuotas_postergar=_LONG,
        ),
        key=("id_solicitud",),
        redelivered=True,
    ),
    "tarjeta_cliente": TableSpec(
        _build_schema(nro_tarjeta=_LONG, numrun=_LONG),
        key=("nro_tarjeta",),
    ),
    "transaccion_tarjeta_cliente": TableSpec(
        _build_schema(
            nro_tarjeta=_LONG,
            nro_transaccion=_LONG,
            fecha_transaccion=_TIMESTAMP,
            cod_tptran_tarjeta=_LONG,
            monto_transaccion=_LONG,
            monto_total_transaccion=_LONG,
            fecha_carga=_TIMESTAMP,
        ),
        key=TRANSACTION_KEY,
        redelivered=True,
    ),
    "empleado": TableSpec(
        _build_schema(
            id_emp=_LONG,
            numrun_emp=_LONG,
            dvrun_emp=_STRING,
            **dict.fromkeys(EMPLOYEE_NAMES, _STRING),
            sueldo_base=_LONG,
            fecha_nac=_DATE,
            fecha_contrato=_DATE,
            id_estado_civil=_LONG,
            telefono=_LONG,
            uni_id=_LONG,
            car_id=_LONG,
        ),
        key=("id_emp",),
    ),
    "persona": TableSpec(
        _build_schema(
            numrun=_LONG,
            dv_run=_STRING,
            **dict.fromkeys(PERSON_NAMES, _STRING),
            fecha_nacimiento=_DATE,
        ),
        key=("numrun",),
    ),
    "atencion": TableSpec(
        _build_schema(
            ate_id=_LONG,
            pac_run=_LONG,
            esp_id=_LONG,
            med_run=_LONG,
            fecha_atencion=_TIMESTAMP,
            costo=_LONG,
            fecha_venc_pago=_TIMESTAMP,
            fecha_pago=_TIMESTAMP,
        ),
        key=("ate_id",),
        redelivered=True,
    ),
    "gasto_comun": TableSpec(
        _build_schema(
            anno_mes_pcgc=_LONG,
            id_edif=_LONG,
            nro_depto=_LONG,
            nombre_edif=_STRING,
            numrun_adm=_LONG,
            numrun_rpgc=_LONG,
            fecha_desde_gc=_DATE,
            fecha_hasta_gc=_DATE,
            fecha_pago_gc=_DATE,
            monto_total_gc=_LONG,
            multa_gc=_LONG,
        ),
        key=BILL_KEY,
    ),
    "pago_gasto_comun": TableSpec(
        _build_schema(
            anno_mes_pcgc=_LONG,
            id_edif=_LONG,
            nro_depto=_LONG,
            fecha_cancelacion=_DATE,
            monto_cancelado=_LONG,
            fecha_carga=_TIMESTAMP,
        ),
        key=(),
        redelivered=True,
    ),
}

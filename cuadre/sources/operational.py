"""Build source tables directly from an operational database's normalized tables.

The database has a table for each code list and each person type, stores visits separately from
their bills, and stores numbers as decimals. Pass the tables of one business at a time, since two
businesses may use the same table name or record different names for the same RUN.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from cuadre.operators.joins import lookup
from cuadre.operators.ordering import with_line_numbers
from cuadre.sources.schemas import (
    BILL_KEY,
    CUSTOMER_NAMES,
    EMPLOYEE_NAMES,
    PERSON_NAMES,
    TABLES,
    WIDE_DECIMAL_TYPES,
)
from cuadre.sources.tables import SchemaError, Tables

# The (code, name) columns of each code table. Name corrections can be supplied in the same format.
CODE_TABLES = {
    "tipo_cliente": ("cod_tipo_cliente", "nombre_tipo_cliente"),
    "credito": ("cod_credito", "nombre_credito"),
    "tipo_transaccion_tarjeta": ("cod_tptran_tarjeta", "nombre_tptran_tarjeta"),
    "estado_civil": ("id_estado_civil", "nombre_estado_civil"),
    "especialidad": ("esp_id", "nombre"),
    "unidad": ("uni_id", "nombre"),
    "cargo": ("car_id", "nombre"),
    "correccion_especialidad": ("esp_id", "nombre"),
    "correccion_unidad": ("uni_id", "nombre"),
    "correccion_cargo": ("car_id", "nombre"),
}
# The (lower bound, upper bound, percentage) columns of each band table.
BAND_TABLES = {
    "tramo_aporte_sbif": ("tramo_inf_av_sav", "tramo_sup_av_sav", "porc_aporte_sbif"),
    "porc_descto_3ra_edad": ("anno_ini", "anno_ter", "porcentaje_descto"),
}
# Column name suffixes of the building administrator and payer tables.
BUILDING_ROLE_SUFFIXES = {
    "administrador": "adm",
    "responsable_pago_gasto_comun": "rpgc",
}
# Columns that a business may omit because its jobs do not use them. They default to null.
OPTIONAL_COLUMNS = {
    "catalogo": ("nombre", "desde", "hasta", "porcentaje"),
    "cliente": ("nro_cliente", *CUSTOMER_NAMES),
    "transaccion_tarjeta_cliente": ("fecha_carga",),
    "empleado": (
        *("sueldo_base", "fecha_nac", "fecha_contrato", "id_estado_civil"),
        *("telefono", "uni_id", "car_id"),
    ),
    "persona": ("fecha_nacimiento",),
    "atencion": ("costo",),
    "gasto_comun": ("monto_total_gc",),
    "pago_gasto_comun": ("fecha_cancelacion", "monto_cancelado", "fecha_carga"),
}

_BIGINT_DIGITS = 18


def normalize_operational_tables(
    spark: SparkSession, **raw_tables: DataFrame
) -> Tables:
    """Convert one business's tables, read via JDBC or otherwise and passed by name, to sources."""
    source_tables = {name: df for name, df in raw_tables.items() if name in TABLES}
    if catalog_dfs := _build_catalog_lists(raw_tables):
        source_tables["catalogo"] = reduce(DataFrame.unionByName, catalog_dfs)
    if "paciente" in raw_tables:
        source_tables["persona"] = raw_tables["paciente"].withColumnRenamed(
            "pac_run", "numrun"
        )
    if "medico" in raw_tables:
        doctors_df = raw_tables["medico"].withColumn("id_emp", F.col("med_run"))
        renames = {"med_run": "numrun_emp", "dv_run": "dvrun_emp"}
        renames |= dict(zip(PERSON_NAMES, EMPLOYEE_NAMES))
        source_tables["empleado"] = doctors_df.withColumnsRenamed(renames)
    if "pago_atencion" in raw_tables:
        bills_df = raw_tables["pago_atencion"].select(
            "ate_id", "fecha_venc_pago", "fecha_pago"
        )
        source_tables["atencion"] = raw_tables["atencion"].join(
            bills_df, "ate_id", "left"
        )
    if "edificio" in raw_tables:
        buildings_df = raw_tables["edificio"].select(
            "id_edif", "nombre_edif", "numrun_adm"
        )
        source_tables["gasto_comun"] = lookup(
            raw_tables["gasto_comun"], buildings_df, ["id_edif"], BILL_KEY, "left"
        )
        source_tables["persona"] = _merge_building_people(raw_tables)
    return Tables(
        spark, **{name: _cast_to_schema(df, name) for name, df in source_tables.items()}
    )


def _build_catalog_lists(raw_tables: dict[str, DataFrame]) -> list[DataFrame]:
    lookup_tables = {}
    for name, df in raw_tables.items():
        if name in CODE_TABLES:
            lookup_tables[name] = df.select(*CODE_TABLES[name]).toDF("codigo", "nombre")
        if name in BAND_TABLES:
            numbered_df = with_line_numbers(
                df.select(*BAND_TABLES[name]), *BAND_TABLES[name]
            )
            lookup_tables[name] = numbered_df.toDF(
                "codigo", "desde", "hasta", "porcentaje"
            )
    tagged_dfs = (
        lookup_df.withColumn("tabla", F.lit(name))
        for name, lookup_df in lookup_tables.items()
    )
    return [_cast_to_schema(lookup_df, "catalogo") for lookup_df in tagged_dfs]


def _merge_building_people(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Union administrators and payers, keeping the administrator record for anyone in both."""
    administrators_df, payers_df = (
        raw_tables[name]
        .select(
            *(f"{column}_{suffix}" for column in ("numrun", "dvrun", *CUSTOMER_NAMES))
        )
        .toDF("numrun", "dv_run", *PERSON_NAMES)
        for name, suffix in BUILDING_ROLE_SUFFIXES.items()
    )
    return administrators_df.unionByName(
        payers_df.join(administrators_df, "numrun", "anti")
    )


def _cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns and cast them to their types, rounding fractional pesos.

    Card numbers remain decimals if their column has more digits than a bigint can hold.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    columns = []
    for field in TABLES[table].schema:
        if field.name in source_types:
            value = (
                F.round(field.name)
                if field.dataType == LongType()
                else F.col(field.name)
            )
        elif field.name in OPTIONAL_COLUMNS.get(table, ()):
            value = F.lit(None)
        else:
            raise SchemaError(f"table {table} lacks column {field.name}")
        source_type = source_types.get(field.name)
        target_type = field.dataType
        if (
            isinstance(source_type, DecimalType)
            and source_type.precision - source_type.scale > _BIGINT_DIGITS
        ):
            target_type = WIDE_DECIMAL_TYPES.get(field.name, target_type)
        columns.append(value.cast(target_type).alias(field.name))
    return df.select(columns)

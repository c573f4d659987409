"""Column profiling, key validation and referential integrity checks for the source tables."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from cuadre.functions.aggregates import total
from cuadre.functions.text import REPLACEMENT_CHARACTER
from cuadre.operators.joins import aggregate_lookup
from cuadre.sources.schemas import TABLES
from cuadre.sources.scratch import literal_frame
from cuadre.sources.tables import Source, Tables

# Foreign key columns used by the jobs, mapped to the table or code list they reference.
FOREIGN_KEYS = {
    "cliente": {"cod_tipo_cliente": "tipo_cliente"},
    "credito_cliente": {"nro_cliente": "cliente.nro_cliente", "cod_credito": "credito"},
    "cuota_credito_cliente": {"nro_solic_credito": "credito_cliente.nro_solic_credito"},
    "tarjeta_cliente": {"numrun": "cliente.numrun"},
    "transaccion_tarjeta_cliente": {
        "nro_tarjeta": "tarjeta_cliente.nro_tarjeta",
        "cod_tptran_tarjeta": "tipo_transaccion_tarjeta",
    },
    "empleado": {"id_estado_civil": "estado_civil", "uni_id": "unidad"},
    "atencion": {
        "pac_run": "persona.numrun",
        "med_run": "empleado.numrun_emp",
        "esp_id": "especialidad",
    },
    "gasto_comun": {"numrun_adm": "persona.numrun", "numrun_rpgc": "persona.numrun"},
}
# Columns other than the primary key that the jobs assume are unique.
ALTERNATE_KEYS = {"cliente": ("numrun",), "empleado": ("numrun_emp",)}


def source_tables_check(spark: SparkSession, source: Source) -> DataFrame:
    """Validate schemas, then count nulls, blanks and encoding errors in one scan per table."""
    tables = Tables.open(spark, source)
    tables.require(*TABLES)
    profiles = (
        tables[name]
        .agg(F.array(*map(_profile_column, spec.schema)).alias("columns"))
        .select(F.lit(name).alias("table_name"), F.inline("columns"))
        for name, spec in TABLES.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def source_key_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check that keys are non-null and rows sharing a key are identical, as all jobs assume.

    ``copies`` counts extra identical rows; ``conflicting_keys`` counts keys with differing rows. A
    key is not ``sound`` if it has conflicts, nulls, or duplicates in a table that disallows them.
    """
    tables = Tables.open(spark, source)
    tables.require(*TABLES)
    keys = [(name, spec.key) for name, spec in TABLES.items() if spec.key]
    results = (
        _check_key(tables, name, key) for name, key in [*keys, *ALTERNATE_KEYS.items()]
    )
    return reduce(DataFrame.unionByName, results)


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null and orphaned rows that an inner join would drop for each foreign key.

    All keys are pre-aggregated by value and checked in a single join, which avoids skew.
    """
    tables = Tables.open(spark, source)
    tables.require(*FOREIGN_KEYS, "persona", "catalogo")
    group_cols = ["table_name", "column_name"]
    value_counts = (
        reduce(
            DataFrame.unionByName,
            (_get_foreign_key_values(tables, name) for name in FOREIGN_KEYS),
        )
        .groupBy(*group_cols, "target", "value")
        .count()
    )
    is_null = F.col("value").isNull()
    is_orphan = ~is_null & F.col("is_known").isNull()
    keys = [
        (table, column) for table, columns in FOREIGN_KEYS.items() for column in columns
    ]
    return aggregate_lookup(
        literal_frame(spark, keys, "table_name string, column_name string"),
        value_counts.join(
            _get_referenced_key_values(tables), ["target", "value"], "left"
        ),
        group_cols,
        row_count=F.sum("count"),
        null_rows=total("count", where=is_null),
        orphan_rows=total("count", where=is_orphan),
        orphan_values=F.count_if(is_orphan),
    )


def _profile_column(field: StructField) -> Column:
    text_col = field.name if field.dataType == StringType() else None
    metrics = {
        "row_count": "count(*)",
        "null_count": f"count_if({field.name} IS NULL)",
        "blank_count": text_col and f"count_if(trim({text_col}) = '')",
        "damaged_count": text_col
        and f"count_if(contains({text_col}, '{REPLACEMENT_CHARACTER}'))",
        "max_length": text_col and f"coalesce(max(length({text_col})), 0)",
    }
    columns = ", ".join(
        f"bigint({expr or 'NULL'}) AS {name}" for name, expr in metrics.items()
    )
    return F.expr(f"struct('{field.name}' AS column_name, {columns})")


def _check_key(tables: Tables, name: str, key: tuple[str, ...]) -> DataFrame:
    row_count = F.col("rows")
    version_count = F.col("versions")
    has_null = reduce(or_, (F.col(column).isNull() for column in key))
    duplicates_ok = (F.col("copies") == 0) | F.lit(TABLES[name].redelivered)
    return (
        tables[name]
        .groupBy(*tables[name].columns)
        .count()
        .groupBy(*key)
        .agg(F.sum("count").alias("rows"), F.count("*").alias("versions"))
        .agg(
            F.lit(name).alias("table_name"),
            F.lit(", ".join(key)).alias("key_columns"),
            total(row_count).alias("row_count"),
            total(row_count, where=has_null).alias("null_keys"),
            total(row_count - version_count).alias("copies"),
            F.count_if(version_count > 1).alias("conflicting_keys"),
        )
        .withColumn(
            "sound", F.expr("null_keys = 0 AND conflicting_keys = 0") & duplicates_ok
        )
    )


def _get_foreign_key_values(tables: Tables, name: str) -> DataFrame:
    spec = TABLES[name]
    df = (
        tables[name].dropDuplicates(list(spec.key))
        if spec.redelivered
        else tables[name]
    )
    foreign_key_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(target).alias("target"),
            F.col(column).alias("value"),
        )
        for column, target in FOREIGN_KEYS[name].items()
    ]
    return df.select(
        F.lit(name).alias("table_name"), F.inline(F.array(*foreign_key_structs))
    )


def _get_referenced_key_values(tables: Tables) -> DataFrame:
    parent_keys = tables["catalogo"].select("tabla", "codigo")
    targets = {
        target for columns in FOREIGN_KEYS.values() for target in columns.values()
    }
    for target in sorted(targets):
        table, _, column = target.partition(".")
        if column:
            parent_keys = parent_keys.union(tables[table].select(F.lit(target), column))
    # Deduplicate the referenced keys to prevent join fan-out.
    return (
        parent_keys.toDF("target", "value")
        .distinct()
        .withColumn("is_known", F.lit(True))
    )

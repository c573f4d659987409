"""Load the four large extracts into monthly partitions so jobs read only the months they need.

The output folder is a *store*: any job can use it as its source instead of the extracts. All other
tables are still read from their original location.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.aggregates import total
from cuadre.functions.periods import is_valid_period, period_of
from cuadre.plans.runs import RunResult, report
from cuadre.sources.digests import find_changed_partitions, compute_partition_digests
from cuadre.sources.schemas import MONTH_PARTITION_COLUMNS, PERIOD
from cuadre.sources.scratch import literal_frame
from cuadre.sources.tables import Source, Tables, monthly_table_name
from cuadre.sources.warehouse import Output, Release, Warehouse

# Default partition for rows with no date or no valid period.
UNKNOWN_MONTH = 0

# Amount column used to reconcile each table's monthly partitions.
CONTROL_TOTAL_COLUMNS = {
    "transaccion_tarjeta_cliente": "monto_transaccion",
    "atencion": "costo",
    "gasto_comun": "monto_total_gc",
    "pago_gasto_comun": "monto_cancelado",
}


def month_partition(name: str) -> Column:
    """Return the YYYYMM partition expression for one of the four monthly tables."""
    source_col = F.col(MONTH_PARTITION_COLUMNS[name])
    is_period = MONTH_PARTITION_COLUMNS[name] == PERIOD
    month = (
        F.when(is_valid_period(source_col), source_col)
        if is_period
        else period_of(source_col)
    )
    return F.coalesce(month, F.lit(UNKNOWN_MONTH)).cast("int")


def run_source_load(
    tables: Tables, warehouse: Warehouse, *, months: Sequence[int] | None = None
) -> RunResult:
    """Deduplicate transactions, visits, bills and payments and load them into monthly partitions.

    Only the given ``months`` are overwritten, even if they have no source rows. The default is the
    months that changed since the last load, so reloading the same extracts uses no extra storage.
    All four tables are published atomically, so an interrupted load can simply be rerun.
    """
    tables.pin(*MONTH_PARTITION_COLUMNS)
    outputs, replaced_count = {}, 0
    with warehouse.release() as release:
        tables.note_as_extracts(release)
        for name in MONTH_PARTITION_COLUMNS:
            to_load = _resolve_months_to_load(tables, name, months, release)
            table, month = monthly_table_name(name), month_partition(name)
            if to_load or not warehouse.has(table):
                rows = tables[name].filter(month.isin([*map(int, to_load)])).distinct()
                outputs[table] = release.replace_partitions(
                    table, rows, month, clearing=to_load
                )
                replaced_count += len(to_load)
    rows = sum(map(release.rows, outputs))
    return report("source load", release, outputs, months=replaced_count, rows=rows)


def months_report(warehouse: Warehouse) -> DataFrame:
    """Return the source row count, stored row count and stored amount per table and month."""

    def summarize(name: str) -> DataFrame:
        df = warehouse.read(monthly_table_name(name))
        by_month = df.groupBy(
            F.lit(name).alias("table_name"), month_partition(name).alias("year_month")
        )
        amount = total(CONTROL_TOTAL_COLUMNS[name])
        return by_month.agg(
            F.count("*").alias("stored_rows"), amount.alias("stored_amount")
        )

    source_counts = [
        (name, int(month), row_count)
        for name in MONTH_PARTITION_COLUMNS
        for month, (row_count, _) in warehouse.mark(monthly_table_name(name)).items()
    ]
    schema = "table_name string, year_month int, delivered bigint"
    totals = reduce(DataFrame.union, map(summarize, MONTH_PARTITION_COLUMNS))
    key = ["table_name", "year_month"]
    return (
        literal_frame(warehouse.spark, source_counts, schema)
        .join(totals, key)
        .orderBy(key)
    )


def monthly_source_load(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    months: Sequence[int] | None = None,
) -> DataFrame:
    """Run :func:`run_source_load` and reconcile every stored month against the source counts."""
    warehouse = Warehouse(spark, output)
    run_source_load(Tables.open(spark, source), warehouse, months=months)
    return months_report(warehouse)


def _resolve_months_to_load(
    tables: Tables, name: str, months: Sequence[int] | None, release: Release
) -> set[str]:
    """Return the months to overwrite for a table and record their digests in the release."""
    table = monthly_table_name(name)
    incoming = compute_partition_digests(
        tables, name, month_partition(name), release, f"{table}_files"
    )
    loaded = release.warehouse.mark(table) or {}
    to_load = (
        find_changed_partitions(loaded, incoming)
        if months is None
        else set(map(str, months))
    )
    retained = {
        month: digest for month, digest in loaded.items() if month not in to_load
    }
    release.mark(
        table,
        retained | {month: incoming[month] for month in to_load & incoming.keys()},
    )
    return to_load

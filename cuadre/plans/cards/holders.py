"""Card holder lookup table, which every card job joins to its transactions.

Cards and customers are too large to broadcast and change far less often than the jobs run, so their
join can be persisted, bucketed by card number. Jobs that use that store as their source then
shuffle only the transactions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.defaults import RUN_DATE
from cuadre.functions.aggregates import total
from cuadre.operators.joins import lookup, shuffle_partitions
from cuadre.plans.cards.transactions import get_transactions_for_years, with_holder
from cuadre.plans.runs import RunResult, logger, report
from cuadre.sources.tables import Source, Tables
from cuadre.sources.warehouse import Output, Warehouse

HOLDERS = "card_holders"

_INPUT_TABLES = ("tarjeta_cliente", "cliente")


def get_card_holders(tables: Tables) -> DataFrame:
    """Return each card that matches a customer, with that customer's RUN, number and type.

    The persisted table is reused only if its fingerprint matches the current source files.
    """
    if marker := tables.store and tables.store.mark(HOLDERS):
        if marker["files"] == tables.fingerprint(*_INPUT_TABLES):
            return tables.store.read(HOLDERS)
        logger.warning("cards or customers have changed since the holders were stored")
    return _join_cards_to_customers(tables)


def card_holders(tables: Tables) -> DataFrame:
    """Return each card that matches a customer, with that customer's RUN."""
    return get_card_holders(tables).select("numrun", "nro_tarjeta", "dvrun")


def run_holder_buckets(
    tables: Tables, warehouse: Warehouse, *, buckets: int | None = None
) -> RunResult:
    """Write the bucketed card holder table, unless its source files and bucket count are unchanged.

    ``buckets`` sets the number of tasks in downstream transaction joins and defaults to the
    session's shuffle partition count.
    """
    buckets = buckets or shuffle_partitions(tables.spark)
    expected_marker = {"files": tables.fingerprint(*_INPUT_TABLES), "buckets": buckets}
    if expected_marker["files"] is None:
        raise ValueError(
            "holders can be stored only from files, whose changes can be seen"
        )
    if warehouse.mark(HOLDERS) == expected_marker:
        return RunResult("holder buckets", {"rows": 0}, {})
    with warehouse.release() as release:
        tables.note_as_extracts(release)
        holders = release.replace_in_buckets(
            HOLDERS, _join_cards_to_customers(tables), "nro_tarjeta", buckets
        )
        release.mark(HOLDERS, expected_marker)
    return report(
        "holder buckets", release, {HOLDERS: holders}, rows=release.rows(HOLDERS)
    )


def stored_holder_spending(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    year: int = RUN_DATE.year - 1,
    buckets: int | None = None,
) -> DataFrame:
    """Run :func:`run_holder_buckets`; aggregate cards and a year's spending by customer type."""
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    run_holder_buckets(tables, warehouse, buckets=buckets)
    holders = warehouse.read(HOLDERS).select("nro_tarjeta", "cod_tipo_cliente")
    return (
        with_holder(get_transactions_for_years(tables, year), holders)
        .unionByName(holders, allowMissingColumns=True)
        .groupBy("cod_tipo_cliente")
        .agg(
            F.count_if(F.isnull("nro_transaccion")).alias("cards"),
            F.count("nro_transaccion").alias("transactions"),
            total("monto_transaccion").alias("amount"),
        )
    )


def _join_cards_to_customers(tables: Tables) -> DataFrame:
    customers = tables["cliente"].select(
        "numrun", "dvrun", "nro_cliente", "cod_tipo_cliente"
    )
    cards = tables["tarjeta_cliente"]
    return lookup(cards, customers, ["numrun"], ["nro_tarjeta"], whole_tables=True)

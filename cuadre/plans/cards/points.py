"""Loyalty points on last year's card transactions, per transaction and per month."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.defaults import RUN_DATE
from cuadre.functions.aggregates import total
from cuadre.functions.money import floored_blocks
from cuadre.functions.rules import (
    Tier,
    first_match,
    name_matches,
    validate_tiers,
    tier_value,
)
from cuadre.functions.text import match_key
from cuadre.operators.joins import lookup
from cuadre.operators.ordering import sort_for_report
from cuadre.operators.summaries import active_months, sort_by_month, monthly_pivot
from cuadre.plans.cards.holders import get_card_holders
from cuadre.plans.cards.transactions import (
    CARD_TABLES,
    DETAIL_ORDER,
    TRANSACTIONS,
    transaction_month,
    transaction_types,
    get_transactions_for_years,
    with_holder,
)
from cuadre.plans.runs import RunResult, report
from cuadre.sources.catalog import get_code_list
from cuadre.sources.schemas import TRANSACTION_KEY
from cuadre.sources.scratch import materialize
from cuadre.sources.tables import Source, Tables
from cuadre.sources.warehouse import Output, Warehouse

POINTS_DETAIL = "detalle_puntos_tarjeta_catb"
POINTS_SUMMARY = "resumen_puntos_tarjeta_catb"

# Summary categories and the type name keywords that map to them, in order of precedence.
CATEGORIES = ("compras", "avances", "savances")
CATEGORY_KEYWORDS = {"SUPER": "savances", "AVANCE": "avances"}


@dataclass(frozen=True)
class PointsRules:
    """Configuration for the loyalty points programme.

    Each full ``block`` of a transaction amount earns ``base_rate`` points. Customers whose type
    name matches ``bonus_pattern`` also earn a bonus on every block in the year, set by their annual
    spending tier. With ``fold_accents``, the summary treats "Súper" as "Super".
    """

    block: int = 100_000
    base_rate: int = 250
    bonus_pattern: str = "DUE|PENSION|TERCERA"
    tiers: tuple[Tier, ...] = (
        Tier(500_000, 700_000, 300),
        Tier(700_001, 900_000, 550),
        Tier(900_001, None, 700),
    )
    fold_accents: bool = False

    def __post_init__(self) -> None:
        validate_tiers(self.tiers)

    def blocks(self) -> Column:
        """Return the number of full blocks in the transaction amount, or 0 if it is null."""
        return floored_blocks(F.zeroifnull("monto_transaccion"), self.block)

    def rate(self, year_total: Column) -> Column:
        """Return the points earned per block. Requires an ``earns_bonus`` column."""
        bonus = F.when(
            F.col("earns_bonus"), tier_value(year_total, self.tiers)
        ).otherwise(0)
        return (bonus + self.base_rate).cast("bigint")

    def category(self) -> Column:
        """Map the transaction type name to its summary category."""
        name = (
            match_key("tipo_transaccion")
            if self.fold_accents
            else F.upper("tipo_transaccion")
        )
        cases = (
            (name.contains(keyword), category)
            for keyword, category in CATEGORY_KEYWORDS.items()
        )
        return first_match(cases, "compras")


def programme_members(tables: Tables, rules: PointsRules) -> DataFrame:
    """Return customers whose type is in the catalog, with ``tipo_cliente`` and ``earns_bonus``."""
    customers = tables["cliente"].select(
        "nro_cliente", "numrun", "dvrun", "cod_tipo_cliente"
    )
    return customers.join(_member_types(tables, rules), "cod_tipo_cliente")


def member_cards(tables: Tables, rules: PointsRules) -> DataFrame:
    """Return the cards held by :func:`programme_members`, with their cardholder columns."""
    return get_card_holders(tables).join(
        _member_types(tables, rules), "cod_tipo_cliente"
    )


def member_transactions(tables: Tables, year: int, rules: PointsRules) -> DataFrame:
    """Return a year's deduplicated transactions, left-joined to programme members.

    The result is materialized so that the source is scanned and deduplicated only once.
    """
    cards = member_cards(tables, rules).select(
        "nro_tarjeta", "numrun", "dvrun", "earns_bonus"
    )
    transactions = get_transactions_for_years(tables, year).drop(
        "monto_total_transaccion", "fecha_carga"
    )
    return materialize(with_holder(transactions, cards, "left"))


def build_points_detail(
    transactions: DataFrame, tables: Tables, rules: PointsRules
) -> DataFrame:
    """Calculate points for the :func:`member_transactions` with a known customer and type.

    Only bonus customers' rows are joined to their annual spending. A window partitioned by customer
    would cause skew by sending all rows of the largest account to one task.
    """
    bonus_rows = transactions.filter("earns_bonus")
    spending = bonus_rows.groupBy("numrun").agg(
        total("monto_transaccion").alias("year_total")
    )
    enriched = lookup(bonus_rows, spending, ["numrun"], TRANSACTION_KEY).unionByName(
        transactions.filter(~F.col("earns_bonus")), allowMissingColumns=True
    )
    return enriched.join(transaction_types(tables), "cod_tptran_tarjeta").select(
        "numrun",
        "dvrun",
        "nro_tarjeta",
        "nro_transaccion",
        "fecha_transaccion",
        "tipo_transaccion",
        "monto_transaccion",
        (rules.blocks() * rules.rate(F.col("year_total"))).alias("puntos_allthebest"),
    )


def build_points_summary(
    detail: DataFrame, months: DataFrame, rules: PointsRules
) -> DataFrame:
    """Pivot amounts and points by category, with one row for each month in ``months``."""
    type_totals = detail.groupBy(transaction_month(), "tipo_transaccion").agg(
        F.sum("monto_transaccion").alias("amount"),
        F.sum("puntos_allthebest").alias("points"),
    )
    measures = {"monto_total": "amount", "total_puntos": "points"}
    return monthly_pivot(months, type_totals, rules.category(), CATEGORIES, measures)


def run_card_points(
    tables: Tables,
    warehouse: Warehouse,
    *,
    run_date: date = RUN_DATE,
    rules: PointsRules = PointsRules(),
) -> RunResult:
    """Rebuild the points detail and summary in one release for the year before the run date."""
    tables.require(*CARD_TABLES)
    year = run_date.year - 1
    transactions = member_transactions(tables, year, rules)
    detail_rows = build_points_detail(transactions, tables, rules)
    months = active_months(transactions, "fecha_transaccion")
    with warehouse.release() as release:
        detail = release.replace(POINTS_DETAIL, detail_rows)
        summary = release.replace(
            POINTS_SUMMARY, build_points_summary(detail, months, rules)
        )
    return report(
        "card points",
        release,
        {POINTS_DETAIL: detail, POINTS_SUMMARY: summary},
        year=year,
        detail_rows=release.rows(POINTS_DETAIL),
        summary_rows=release.rows(POINTS_SUMMARY),
    )


def card_points_detail(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    run_date: date = RUN_DATE,
    rules: PointsRules = PointsRules(),
) -> DataFrame:
    """Run :func:`run_card_points`; return the detail sorted by date, customer and transaction."""
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    result = run_card_points(tables, warehouse, run_date=run_date, rules=rules)
    return sort_for_report(result.tables[POINTS_DETAIL], *DETAIL_ORDER)


def card_points_summary(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    run_date: date = RUN_DATE,
    rules: PointsRules = PointsRules(),
) -> DataFrame:
    """Run :func:`run_card_points` and return the amount and points totals sorted by month."""
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    result = run_card_points(tables, warehouse, run_date=run_date, rules=rules)
    return sort_by_month(result.tables[POINTS_SUMMARY])


def diff_customer_points(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the customers whose row count or total points differ between two detail tables."""
    is_new = F.col("is_new")
    return (
        before.withColumn("is_new", F.lit(False))
        .unionByName(after.withColumn("is_new", F.lit(True)))
        .groupBy("numrun")
        .agg(
            F.count_if(~is_new).alias("rows_before"),
            F.count_if(is_new).alias("rows_after"),
            total("puntos_allthebest", where=~is_new).alias("points_before"),
            total("puntos_allthebest", where=is_new).alias("points_after"),
        )
        .filter("rows_before != rows_after OR points_before != points_after")
    )


def card_points_late_refresh(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    run_date: date = RUN_DATE,
    rules: PointsRules = PointsRules(),
) -> DataFrame:
    """Build points as of the run date, rerun with late-arriving data and return changed customers.

    The year is fully rebuilt because one late row can change the rate on all of a customer's rows.
    """
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    as_of_tables = tables.as_loaded_before(TRANSACTIONS, run_date)
    baseline = run_card_points(as_of_tables, warehouse, run_date=run_date, rules=rules)
    refreshed = run_card_points(tables, warehouse, run_date=run_date, rules=rules)
    return diff_customer_points(
        baseline.tables[POINTS_DETAIL], refreshed.tables[POINTS_DETAIL]
    )


def _member_types(tables: Tables, rules: PointsRules) -> DataFrame:
    types = get_code_list(tables, "tipo_cliente", "cod_tipo_cliente", "tipo_cliente")
    return types.withColumn(
        "earns_bonus", name_matches("tipo_cliente", rules.bonus_pattern)
    )

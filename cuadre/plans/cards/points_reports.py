"""Points programme reports: balances, tier migration, top earners and row count reconciliation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.defaults import RUN_DATE
from cuadre.functions.aggregates import total
from cuadre.functions.rules import first_match, tier_number
from cuadre.operators.joins import (
    HotKeys,
    aggregate_lookup,
    lookup,
    merge_rows_by_key,
    repartition_by_size,
    estimate_task_count,
)
from cuadre.operators.ordering import (
    partition_by_range,
    top_per_group,
    with_preceding_sums,
    with_group_total,
)
from cuadre.operators.summaries import explode_values
from cuadre.plans.cards.holders import card_holders
from cuadre.plans.cards.levy import with_levy
from cuadre.plans.cards.points import PointsRules, member_cards, programme_members
from cuadre.plans.cards.transactions import (
    TRANSACTIONS,
    drop_undated,
    transaction_month,
    get_transactions_for_years,
    with_holder,
    with_type,
)
from cuadre.plans.loans.loyalty import LoyaltyRules, with_reward
from cuadre.sources.catalog import get_code_list
from cuadre.sources.schemas import TRANSACTION_KEY
from cuadre.sources.scratch import materialize
from cuadre.sources.tables import Source, Tables


def points_running_balance(
    spark: SparkSession, source: Source, *, rules: PointsRules = PointsRules()
) -> DataFrame:
    """Return each transaction with the customer's running base points balance and annual spending.

    Only hot keys (customers with too many transactions for one task) are range-partitioned.
    """
    tables = Tables.open(spark, source)
    order_cols = ["fecha_transaccion", *TRANSACTION_KEY]
    amount = F.col("monto_transaccion")
    transactions = with_holder(drop_undated(tables[TRANSACTIONS]), card_holders(tables))
    transactions = materialize(transactions.select("numrun", *order_cols, amount))
    base_points = rules.blocks() * rules.base_rate
    year = F.year("fecha_transaccion")
    output_cols = [*TRANSACTION_KEY, "numrun", base_points.alias("base_points")]

    def compute_with_window(df: DataFrame) -> DataFrame:
        customer_window = Window.partitionBy("numrun")
        running_window = customer_window.orderBy(*order_cols).rowsBetween(
            Window.unboundedPreceding, 0
        )
        df = repartition_by_size(df, "numrun").withColumn(
            "balance", F.sum(base_points).over(running_window)
        )
        year_total = F.zeroifnull(
            F.sum(amount).over(Window.partitionBy("numrun", year))
        )
        return df.select(*output_cols, "balance", year_total.alias("year_total"))

    def compute_with_range_partitions(df: DataFrame) -> DataFrame:
        df = partition_by_range(df, "numrun", *order_cols)
        df = with_preceding_sums(df, ["numrun"], order_cols, opening=base_points)
        df = df.withColumns({"year": year, "balance": F.col("opening") + base_points})
        df = with_group_total(df, ["numrun", "year"], "year_total", amount)
        return df.select(*output_cols, "balance", "year_total")

    if hot_keys := HotKeys.find(transactions, ["numrun"], TRANSACTION_KEY):
        skewed_rows, other_rows = hot_keys.split(transactions)
        return compute_with_range_partitions(skewed_rows).union(
            compute_with_window(other_rows)
        )
    return compute_with_window(transactions)


def points_tier_migration(
    spark: SparkSession,
    source: Source,
    *,
    to_years: Sequence[int] = (2025, 2026),
    rules: PointsRules = PointsRules(),
) -> DataFrame:
    """Count bonus customers for each tier-to-tier transition between consecutive years.

    Tier 0 is spending that earns no bonus. Transitions with no customers are zero-filled.
    """
    tables = Tables.open(spark, source)
    years = sorted({*to_years, *(year - 1 for year in to_years)})
    transactions = get_transactions_for_years(tables, years[0], years[-1])
    customers = programme_members(tables, rules).filter("earns_bonus").select("numrun")
    cards = (
        member_cards(tables, rules)
        .filter("earns_bonus")
        .select("nro_tarjeta", "numrun")
    )
    spending = aggregate_lookup(
        customers,
        with_holder(transactions, cards),
        ["numrun"],
        **{
            f"spent_{year}": total(
                "monto_transaccion", where=F.year("fecha_transaccion") == year
            )
            for year in years
        },
    )
    transitions = []
    for year in to_years:
        previous_spend = F.col(f"spent_{year - 1}")
        current_spend = F.col(f"spent_{year}")
        transitions.append(
            F.struct(
                F.lit(year).alias("to_year"),
                tier_number(previous_spend, rules.tiers).alias("from_tier"),
                tier_number(current_spend, rules.tiers).alias("to_tier"),
                (current_spend - previous_spend).alias("change"),
            )
        )
    tiers = range(len(rules.tiers) + 1)
    years_df = explode_values(spark.range(1), "to_year", to_years).drop("id")
    return aggregate_lookup(
        explode_values(explode_values(years_df, "from_tier", tiers), "to_tier", tiers),
        spending.select(F.inline(F.array(*transitions))),
        ["to_year", "from_tier", "to_tier"],
        customers=F.count("*"),
        total_change=F.sum("change"),
    )


def points_top_earners(
    spark: SparkSession,
    source: Source,
    *,
    places: int = 10,
    rules: PointsRules = PointsRules(),
) -> DataFrame:
    """Return the top base points earners per month and customer type; ties go to the lower RUN."""
    tables = Tables.open(spark, source)
    holders = member_cards(tables, rules).select(
        "nro_tarjeta", "numrun", "cod_tipo_cliente"
    )
    transactions = drop_undated(tables[TRANSACTIONS])
    points = with_holder(transactions, holders).select(
        transaction_month(),
        "cod_tipo_cliente",
        "numrun",
        (rules.blocks() * rules.base_rate).alias("base_points"),
        F.lit(1).cast("bigint").alias("transactions"),
    )
    group_cols = ["year_month", "cod_tipo_cliente"]
    sum_cols = ["base_points", "transactions"]
    # This narrow projection compresses so well that its file size would yield too few tasks.
    monthly = merge_rows_by_key(
        materialize(points),
        [*group_cols, "numrun"],
        sum_cols,
        estimate_task_count(transactions),
    )
    earners = monthly.filter(F.col("base_points") > 0)
    top_earners = top_per_group(
        earners, group_cols, [F.desc("base_points"), "numrun"], places
    )
    return top_earners.select(
        *group_cols, "place", "numrun", "base_points", "transactions"
    )


def points_count_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile monthly source transaction counts with the points detail, by drop reason.

    Each dropped row is attributed to its first failed lookup. Undated rows are counted in month 0.
    """
    tables = Tables.open(spark, source)
    customer_types = get_code_list(
        tables, "tipo_cliente", "cod_tipo_cliente"
    ).withColumn("listed", F.lit(True))
    customers = tables["cliente"].join(customer_types, "cod_tipo_cliente", "left")
    customers = customers.select(
        "numrun", F.col("listed").isNotNull().alias("is_member")
    )
    cards = lookup(
        tables["tarjeta_cliente"], customers, ["numrun"], ["nro_tarjeta"], "left"
    )
    cards = cards.select("nro_tarjeta", "is_member", F.lit(True).alias("card_known"))

    drop_reasons = [
        (F.col("card_known").isNull(), "no_card"),
        (F.col("is_member").isNull(), "no_customer"),
        (~F.col("type_listed"), "no_transaction_type"),
        (~F.col("is_member"), "no_customer_type"),
    ]
    statuses = [*(name for _, name in drop_reasons), "processed"]
    month = F.zeroifnull(transaction_month()).alias("year_month")
    status_counts = (
        with_type(with_holder(tables[TRANSACTIONS], cards, "left"), tables)
        .withColumn("fate", first_match(drop_reasons, "processed"))
        .groupBy(month)
        .agg(
            F.count("*").alias("distinct_rows"),
            *(F.count_if(F.col("fate") == status).alias(status) for status in statuses),
            total("monto_transaccion", where=F.col("fate") != "processed").alias(
                "lost_amount"
            ),
        )
    )
    source_counts = (
        tables[TRANSACTIONS].groupBy(month).agg(F.count("*").alias("delivered"))
    )
    duplicate_count = (F.col("delivered") - F.col("distinct_rows")).alias("copies")
    return source_counts.join(status_counts, "year_month").select(
        "year_month", "delivered", duplicate_count, *statuses, "lost_amount"
    )


def customer_year_statement(
    spark: SparkSession,
    source: Source,
    *,
    year: int = RUN_DATE.year - 1,
    rules: PointsRules = PointsRules(),
    loyalty: LoyaltyRules = LoyaltyRules(),
) -> DataFrame:
    """Return one row per customer with the year's loan reward, card points and advance levy."""
    tables = Tables.open(spark, source)
    members = programme_members(tables, rules)
    transactions = with_holder(
        get_transactions_for_years(tables, year), card_holders(tables)
    )
    statements = aggregate_lookup(
        with_reward(members, tables["credito_cliente"], year, loyalty),
        with_levy(with_type(transactions, tables), tables),
        ["numrun"],
        spent=F.sum("monto_transaccion"),
        blocks=total(rules.blocks(), where=F.col("type_listed")),
        levy=total("aporte_sbif", where=F.col("is_advance")),
    )
    points = (F.col("blocks") * rules.rate(F.col("spent"))).alias("points")
    return statements.select(
        "nro_cliente", "borrowed", "reward", "spent", points, "levy"
    )

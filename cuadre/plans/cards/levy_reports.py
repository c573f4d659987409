"""Levy audit reports: band checks, history, rule comparison and a stratified audit sample."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.functions.aggregates import total
from cuadre.functions.periods import period_year
from cuadre.functions.rules import first_match
from cuadre.operators.bands import (
    HIGHEST_VALUE,
    LOWEST_VALUE,
    find_band_gaps,
    join_matching_bands,
    classify_bands,
    with_bands,
)
from cuadre.operators.joins import aggregate_lookup
from cuadre.operators.ordering import with_line_numbers, top_per_group
from cuadre.operators.summaries import with_month_label
from cuadre.plans.cards.levy import build_levied_advances, levy_bands, levy_category
from cuadre.plans.cards.points import PointsRules
from cuadre.plans.cards.strict_levy import strict_category, strict_validation_status
from cuadre.plans.cards.transactions import (
    TRANSACTIONS,
    all_advances,
    drop_undated,
    transaction_month,
    transaction_types,
    deduplicate_transactions,
)
from cuadre.sources.schemas import TRANSACTION_KEY
from cuadre.sources.tables import Source, Tables


def levy_band_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the advances whose amount is null, matches no band or matches multiple bands."""
    tables = Tables.open(spark, source)
    amount = F.col("monto_total_transaccion")
    band_count = F.col("band_count")
    violations = with_bands(all_advances(tables), amount, levy_bands(tables)).filter(
        band_count != 1
    )
    violation_type = first_match(
        [(amount.isNull(), "null_amount"), (band_count == 0, "no_band")],
        "several_bands",
    )
    return deduplicate_transactions(violations).select(
        *TRANSACTION_KEY,
        amount,
        violation_type.alias("problem"),
        "band_count",
        "first_band",
    )


def levy_band_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Report each levy band's validity and how many advances it matches, in total and first."""
    tables = Tables.open(spark, source)
    bands = levy_bands(tables)
    amount = F.col("amount")
    amount_counts = (
        deduplicate_transactions(all_advances(tables))
        .groupBy(F.zeroifnull("monto_total_transaccion").alias("amount"))
        .agg(F.count("*").alias("advances"))
    )
    is_first_match = F.col("first_band") == F.col("codigo")
    return aggregate_lookup(
        classify_bands(bands),
        join_matching_bands(with_bands(amount_counts, amount, bands), amount, bands),
        ["codigo"],
        matched=F.sum("advances"),
        won=total("advances", where=is_first_match),
        won_amount=total(amount * F.col("advances"), where=is_first_match),
    )


def levy_band_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the amount ranges no levy band covers, with the count and total of their advances.

    A single advance in a gap blocks that year's levy if it belongs to a known customer.
    Open-ended ranges have a null bound.
    """
    tables = Tables.open(spark, source)
    amount = F.zeroifnull("monto_total_transaccion")
    gaps = find_band_gaps(levy_bands(tables))
    gap_advances = with_bands(all_advances(tables), amount, gaps).filter(
        F.col("band_count") > 0
    )
    gap_totals = aggregate_lookup(
        gaps,
        deduplicate_transactions(gap_advances).withColumnRenamed(
            "first_band", "codigo"
        ),
        ["codigo"],
        advances=F.count("*"),
        amount=F.sum(amount),
    )
    return gap_totals.select(
        F.col("codigo").cast("int").alias("gap_no"),
        F.nullif("desde", F.lit(LOWEST_VALUE)).alias("gap_from"),
        F.nullif("hasta", F.lit(HIGHEST_VALUE)).alias("gap_to"),
        "advances",
        "amount",
    )


def levy_history_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full monthly levy history in order, with year-to-date and prior-year values."""
    tables = Tables.open(spark, source)
    period = F.col("year_month")
    ytd_window = Window.partitionBy(period_year(period)).orderBy(period)
    prior_year_window = (
        Window.partitionBy(period % 100)
        .orderBy(period_year(period))
        .rangeBetween(-1, -1)
    )
    monthly_totals = (
        build_levied_advances(tables, drop_undated(tables[TRANSACTIONS]))
        .groupBy(transaction_month())
        .agg(F.count("*").alias("advances"), total("aporte_sbif").alias("levy"))
        .withColumn("levy_year_to_date", F.sum("levy").over(ytd_window))
        .withColumn("levy_year_before", F.sum("levy").over(prior_year_window))
    )
    return with_month_label(with_line_numbers(monthly_totals, "year_month"))


def levy_rule_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Break down the monthly first-match levy by strict outcome: exempt, rejected or processed."""
    tables = Tables.open(spark, source)
    advances = build_levied_advances(tables, drop_undated(tables[TRANSACTIONS]))
    is_purchase = F.col("is_purchase")
    is_processed = strict_validation_status() == "processed"
    group_conditions = {
        "first_match": F.lit(True),
        "purchase": is_purchase,
        "refused": ~is_purchase & ~is_processed,
        "strict": ~is_purchase & is_processed,
    }
    aggregations = []
    for name, condition in group_conditions.items():
        aggregations.append(F.count_if(condition).alias(f"{name}_rows"))
        aggregations.append(total("aporte_sbif", where=condition).alias(f"{name}_levy"))
    return advances.groupBy(transaction_month()).agg(*aggregations)


def transaction_type_usage(
    spark: SparkSession, source: Source, *, rules: PointsRules = PointsRules()
) -> DataFrame:
    """Return each transaction type's category in the three summaries, with its count and amount.

    All three classify by keywords in the type name, but inconsistently: for example, the points
    summary treats a supermarket purchase as a super advance.
    """
    tables = Tables.open(spark, source)
    is_advance = F.col("is_advance")
    types = transaction_types(tables).select(
        "cod_tptran_tarjeta",
        "tipo_transaccion",
        rules.category().alias("points_category"),
        F.when(is_advance, levy_category()).alias("levy_category"),
        F.when(is_advance & ~F.col("is_purchase"), strict_category()).alias(
            "strict_category"
        ),
    )
    return aggregate_lookup(
        types,
        deduplicate_transactions(tables[TRANSACTIONS]),
        ["cod_tptran_tarjeta"],
        transactions=F.count("*"),
        amount=F.sum("monto_transaccion"),
    )


def levy_audit_sample(
    spark: SparkSession, source: Source, *, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Return a random sample of advances stratified by month and type, with sampling weights.

    Rows are ranked by a hash of the key and seed, so the sample is deterministic in any row order.
    """
    stratum_cols = ["year_month", "cod_tptran_tarjeta"]
    advances = deduplicate_transactions(
        drop_undated(all_advances(Tables.open(spark, source)))
    ).select(
        *TRANSACTION_KEY,
        transaction_month(),
        "cod_tptran_tarjeta",
        "monto_total_transaccion",
    )
    stratum_sizes = advances.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    sample_order = [F.xxhash64(F.lit(seed), *TRANSACTION_KEY), *TRANSACTION_KEY]
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return (
        top_per_group(advances, stratum_cols, sample_order, per_stratum)
        .join(stratum_sizes, stratum_cols)
        .select(*advances.columns, "stratum_size", weight.alias("weight"))
    )

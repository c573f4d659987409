"""Effective annual loan rates before and after a batch of deferrals."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.defaults import RUN_DATE
from cuadre.functions.aggregates import total
from cuadre.functions.rates import DAYS_PER_YEAR, annual_factor
from cuadre.plans.loans.deferral import get_first_deferrals, validate_source_requests
from cuadre.plans.loans.deferral_rules import (
    LOAN,
    LOANS,
    SCHEDULE,
    DeferralRules,
    generate_deferred_instalments,
)
from cuadre.sources.schemas import INSTALMENT_KEY
from cuadre.sources.tables import Source, Tables


def loan_effective_rates(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    rules: DeferralRules = DeferralRules(),
) -> DataFrame:
    """Compute each loan's annual factor (1 + effective rate) before and after the deferral batch.

    At this factor, the present value of all instalments, paid or not, equals the principal on the
    origination date. Waived instalments count as zero. The factor is null if any instalment has a
    null or negative amount or is not due after origination.
    """
    tables = Tables.open(spark, source)
    deferrals = get_first_deferrals(
        validate_source_requests(tables, rules), tables, run_date, rules
    )
    loans = tables[LOANS].join(
        _aggregate_daily_cash_flows(tables[SCHEDULE], deferrals), LOAN, "left"
    )
    counts = {name: F.zeroifnull(name) for name in ("instalments", "added")}
    factor_after = F.when(F.col("added") > 0, _annual_rate_factor("after")).otherwise(
        F.col("factor_before")
    )
    loans_with_factor = loans.withColumns(
        {**counts, "factor_before": _annual_rate_factor("before")}
    )
    return loans_with_factor.select(
        LOAN, *counts, "factor_before", factor_after.alias("factor_after")
    )


def _aggregate_daily_cash_flows(schedule: DataFrame, deferrals: DataFrame) -> DataFrame:
    """Collect each loan's daily amounts due, before and after deferrals, into a ``days`` array.

    Instalments are aggregated by due date first, so the number of dates bounds the array size.
    """
    amount = F.col("valor_cuota").cast("double")
    is_added = F.col("id_solicitud").isNotNull()
    waivers = deferrals.filter("waived").select(LOAN, "last_number", "waived")
    instalments = schedule.select(*INSTALMENT_KEY, "fecha_venc_cuota", "valor_cuota")
    flagged_instalments = instalments.join(
        waivers.toDF(*INSTALMENT_KEY, "waived"), list(INSTALMENT_KEY), "left"
    )
    scenario_amounts = {
        "before": F.when(is_added, 0.0).otherwise(amount),
        "after": F.when(F.col("waived"), 0.0).otherwise(amount),
    }
    # A daily total is null if any of its amounts is null or negative.
    daily_totals = (
        F.when(F.every((expr >= 0).eqNullSafe(True)), F.sum(expr))
        for expr in scenario_amounts.values()
    )
    cash_flow = F.struct("fecha_venc_cuota", *scenario_amounts)
    return (
        flagged_instalments.unionByName(
            generate_deferred_instalments(deferrals), allowMissingColumns=True
        )
        .groupBy(LOAN, "fecha_venc_cuota")
        .agg(
            F.count_if(~is_added).alias("instalments"),
            F.count_if(is_added).alias("added"),
            *(expr.alias(name) for name, expr in zip(scenario_amounts, daily_totals)),
        )
        .groupBy(LOAN)
        .agg(
            total("instalments").alias("instalments"),
            total("added").alias("added"),
            F.sort_array(F.collect_list(cash_flow)).alias("days"),
        )
    )


def _annual_rate_factor(scenario: str) -> Column:
    """Return the annual factor for the ``before`` or ``after`` scenario, or null if invalid.

    An added instalment is due after an existing one, so its date cannot invalidate ``before``.
    """

    def to_payment(cash_flow: Column) -> Column:
        years = (
            F.datediff(cash_flow["fecha_venc_cuota"], "fecha_otorga_cred")
            / DAYS_PER_YEAR
        )
        return F.struct(years.alias("years"), cash_flow[scenario].alias("value"))

    def solve_factor(payments: Column) -> Column:
        return annual_factor(F.col("monto_solicitado"), payments)

    all_payments = F.transform("days", to_payment)
    is_valid = F.forall(
        all_payments, lambda x: (x["years"] > 0) & x["value"].isNotNull()
    )
    # Wrap the payments in a single-element array so they are evaluated once, not per iteration.
    positive_payments = F.array(F.filter(all_payments, lambda x: x["value"] > 0))
    return F.when(is_valid, F.transform(positive_payments, solve_factor)[0])

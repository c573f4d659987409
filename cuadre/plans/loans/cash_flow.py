"""Outstanding loan receivables and the cash flow impact of a deferral batch."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.defaults import RUN_DATE
from cuadre.functions.aggregates import total
from cuadre.functions.periods import period_of
from cuadre.operators.joins import lookup
from cuadre.plans.loans.deferral import get_first_deferrals, validate_source_requests
from cuadre.plans.loans.deferral_rules import (
    LOAN,
    LOANS,
    SCHEDULE,
    DeferralRules,
    generate_deferred_instalments,
)
from cuadre.sources.catalog import get_code_list
from cuadre.sources.schemas import INSTALMENT_KEY
from cuadre.sources.tables import Source, Tables


def deferral_cash_flow(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    rules: DeferralRules = DeferralRules(),
) -> DataFrame:
    """Return open amounts per product and due month, before and after the deferral batch.

    An instalment is open if its payment date is null. Null due dates are grouped under month 0.
    Changes are derived from the deferrals alone, without building the new schedule.
    """
    tables = Tables.open(spark, source)
    value = F.col("valor_cuota")
    deferrals = get_first_deferrals(
        validate_source_requests(tables, rules), tables, run_date, rules
    )
    loans = tables[LOANS].join(
        get_code_list(tables, "credito", "cod_credito"), "cod_credito"
    )

    def select_flow(
        df: DataFrame, due_column: str, output_column: str, amount: Column
    ) -> DataFrame:
        month = F.zeroifnull(period_of(due_column)).alias("due_month")
        return df.select("cod_credito", month, amount.alias(output_column))

    instalments = lookup(tables[SCHEDULE], loans, [LOAN], INSTALMENT_KEY)
    is_open = F.col("fecha_pago_cuota").isNull()
    baseline = select_flow(
        instalments, "fecha_venc_cuota", "open_before", F.when(is_open, value)
    )
    new_instalments = generate_deferred_instalments(deferrals).join(
        deferrals.select(LOAN, "cod_credito"), LOAN
    )
    added = select_flow(new_instalments, "fecha_venc_cuota", "added", value)
    # A waiver sets the payment date to the due date, so a null due date reopens a paid instalment.
    sign = F.col("was_open").cast("int") - F.col("last_due").isNull().cast("int")
    waived = select_flow(
        deferrals.filter("waived"), "last_due", "waived", sign * F.col("last_value")
    )

    net_change = F.col("added") - F.col("waived")
    # Window partitions stay small, with at most one row per month for each product.
    running_change = F.sum(net_change).over(
        Window.partitionBy("cod_credito").orderBy("due_month")
    )
    return (
        baseline.unionByName(added, allowMissingColumns=True)
        .unionByName(waived, allowMissingColumns=True)
        .groupBy("cod_credito", "due_month")
        .agg(*(total(name).alias(name) for name in ("open_before", "waived", "added")))
        .withColumns(
            {
                "open_after": F.col("open_before") + net_change,
                "running_change": running_change,
            }
        )
    )

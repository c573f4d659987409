"""Cut-off notice outcomes, to measure how many were issued in error or led to payment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.periods import period_to_month_index, period_start
from cuadre.functions.rules import first_match
from cuadre.operators.joins import lookup
from cuadre.plans.buildings.bills import BILLS, PAYMENTS, PERIOD, valid_bills
from cuadre.sources.schemas import BILL_KEY, FLAT_KEY
from cuadre.sources.scratch import materialize
from cuadre.sources.tables import Source, Tables


def fee_notice_follow_up(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct each notice as of its issue date, with its payment date and outcome.

    Notices are issued the day after a period ends, to flats whose payment for the preceding period
    had not been loaded by then. The cut-off date is the due date of the bill on the notice.
    """
    tables = Tables.open(spark, source)
    month = period_to_month_index(F.col(PERIOD))
    bills = tables[BILLS].select(*BILL_KEY, F.lit(True).alias("was_billed"))
    previous_month = (
        bills.unionByName(tables[PAYMENTS], allowMissingColumns=True)
        .groupBy(*FLAT_KEY, (month + 1).alias("month"))
        .agg(
            F.bool_or("was_billed").alias("was_billed"),
            F.to_date(F.min("fecha_carga")).alias("loaded_on"),
            F.min("fecha_cancelacion").alias("paid_on"),
        )
    )
    loaded_on = F.col("loaded_on")
    paid_on = F.col("paid_on")
    issued_on = F.col("issued_on")
    outcome = first_match(
        [
            (loaded_on.isNull() & F.col("was_billed"), "unpaid"),
            (loaded_on.isNull(), "not_billed"),
            (paid_on.isNull(), "paid_undated"),
            (paid_on < issued_on, "paid_before_notice"),
            (paid_on >= F.col("fecha_pago_gc"), "paid_after_cutoff"),
        ],
        "paid_in_time",
    )
    person_keys = ("numrun_adm", "numrun_rpgc")
    notices = materialize(
        valid_bills(tables)
        .withColumns(
            {"month": month, "issued_on": F.add_months(period_start(F.col(PERIOD)), 1)}
        )
        .join(previous_month, [*FLAT_KEY, "month"], "left")
        .filter(loaded_on.isNull() | (loaded_on >= issued_on))
        .select(*BILL_KEY, *person_keys, issued_on, paid_on, outcome.alias("outcome"))
    )
    for join_key in person_keys:
        people = tables["persona"].select(F.col("numrun").alias(join_key))
        notices = lookup(notices, people, [join_key], BILL_KEY, "semi")
    return notices.select(*BILL_KEY, issued_on, paid_on, "outcome")

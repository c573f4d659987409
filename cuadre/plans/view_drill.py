"""A fault injection drill showing what a SQL view returns when its job fails around a release."""

from contextlib import suppress
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.defaults import RUN_DATE
from cuadre.functions.aggregates import total
from cuadre.plans.loans.loyalty import REWARDS, run_loyalty_rewards
from cuadre.plans.runs import (
    AFTER_RELEASE,
    BEFORE_RELEASE,
    SimulatedFailure,
    FaultInjectingWarehouse,
)
from cuadre.sources.scratch import literal_frame
from cuadre.sources.tables import Source, Tables
from cuadre.sources.warehouse import Output, Warehouse

FAILURE_POINTS = (AFTER_RELEASE, BEFORE_RELEASE, AFTER_RELEASE)


def published_views_drill(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    first_year: int = RUN_DATE.year - 1,
) -> DataFrame:
    """Rebuild rewards for three years, failing each run and summarizing the view in a new session.

    A run that fails just after its release must be fully visible, and one that fails just before it
    must not be visible at all. Use a new folder as ``output``.
    """
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    if warehouse.tables():
        raise ValueError(
            f"{warehouse.root.path} holds tables, which a drill must not disturb"
        )
    database = f"cuadre_drill_{uuid4().hex}"
    results = []
    warehouse.keep_views_in(database)
    for year, failure_point in enumerate(FAILURE_POINTS, first_year):
        with suppress(SimulatedFailure):
            failing_warehouse = FaultInjectingWarehouse(warehouse, failure_point)
            run_loyalty_rewards(tables, failing_warehouse, run_date=date(year, 1, 1))
        view = spark.newSession().table(f"{database}.{REWARDS}")
        results.append(
            (
                year,
                failure_point,
                *view.agg(F.count("*"), total("monto_solic_creditos")).first(),
            )
        )
    schema = "run_year int, stopped string, customers bigint, borrowed bigint"
    return literal_frame(spark, results, schema)

"""Remove customers from the reward table so that their rewards can be granted again.

Requests never overwrite an existing reward. If loans were booked late or corrected, the stored
reward is removed, and the customer's next request recomputes it from the current loan data.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.defaults import RUN_DATE
from cuadre.functions.rules import first_match
from cuadre.plans.loans.deferral_rules import LOANS
from cuadre.plans.loans.loyalty import (
    REWARD_REQUESTS,
    REWARDS,
    LoyaltyRules,
    resolve_requests,
    reward_partition,
    get_rewarded_customers,
    run_loyalty_requests,
    run_loyalty_rewards,
)
from cuadre.plans.runs import RunResult, report
from cuadre.sources.scratch import literal_frame, materialize
from cuadre.sources.tables import Source, Tables
from cuadre.sources.warehouse import Output, Warehouse, collect_partitions

# Audit log with an unmodified copy of every removed reward.
REMOVED_REWARDS = "rewards_removed"

_BOOKED_LATE_FROM = date(2025, 7, 1)
_REMOVED_BEFORE = date(2026, 7, 1)


def run_reward_removal(
    warehouse: Warehouse, *, customers: Sequence[int] | DataFrame
) -> RunResult:
    """Atomically remove the given customers' rewards and append them to the audit log.

    ``customers`` is a sequence of IDs or a DataFrame with ``nro_cliente``. Customers without a
    stored reward are ignored. Only the affected partitions are rewritten.
    """
    if not isinstance(customers, DataFrame):
        customers = literal_frame(
            warehouse.spark, [*zip(customers)], "nro_cliente bigint"
        )
    customer_ids = materialize(
        customers.select(F.col("nro_cliente").cast("bigint")).distinct()
    )
    ids_to_remove = materialize(
        customer_ids.join(
            get_rewarded_customers(warehouse, customer_ids), "nro_cliente", "semi"
        )
    )
    partitions = collect_partitions(ids_to_remove, reward_partition())
    if not partitions:
        return RunResult("reward removal", {"removed": 0}, {})
    with warehouse.release() as release:
        existing = warehouse.read(REWARDS, partitions)
        retained = existing.join(ids_to_remove, "nro_cliente", "anti")
        release.replace_partitions(
            REWARDS, retained, reward_partition(), clearing=partitions
        )
        removed = release.append(
            REMOVED_REWARDS, existing.join(ids_to_remove, "nro_cliente", "semi")
        )
    removed_count = release.rows(REMOVED_REWARDS)
    return report(
        "reward removal", release, {REMOVED_REWARDS: removed}, removed=removed_count
    )


def loan_reward_regrant(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    run_date: date = RUN_DATE,
    booked_late_from: date = _BOOKED_LATE_FROM,
    removed_before: date = _REMOVED_BEFORE,
    rules: LoyaltyRules = LoyaltyRules(),
) -> DataFrame:
    """Correct rewards for late-arriving loans and return the status of each reward.

    The initial load excludes loans granted on or after ``booked_late_from``. Customers with a
    request before ``removed_before`` are removed. Later requests are then processed with all loans.
    """
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    is_booked = ~(F.col("fecha_otorga_cred") >= F.lit(booked_late_from)).eqNullSafe(
        True
    )
    initial_tables = tables.replacing(**{LOANS: tables[LOANS].filter(is_booked)})
    initial_result = run_loyalty_rewards(
        initial_tables, warehouse, run_date=run_date, rules=rules
    )

    requests = tables["solicitud"]
    is_early = F.col("fecha_solicitud") < F.lit(removed_before)
    run_reward_removal(
        warehouse, customers=resolve_requests(requests.filter(is_early), tables)
    )
    regrant_tables = tables.replacing(solicitud=requests.filter(~is_early))
    regrant_result = run_loyalty_requests(
        regrant_tables, warehouse, run_date=run_date, rules=rules
    )

    outcomes_by_customer = regrant_result.tables[REWARD_REQUESTS].groupBy("nro_cliente")
    request_summary = outcomes_by_customer.agg(
        F.min("id_solicitud").alias("id_solicitud"),
        F.bool_or(F.col("outcome") == "inserted").alias("is_regranted"),
    )
    rewards_before = initial_result.tables[REWARDS].select(
        "nro_cliente", "monto_pesos_todosuma"
    )
    rewards_after = warehouse.read(REWARDS).select(
        *rewards_before.columns, "monto_solic_creditos"
    )
    status_rules = [
        (F.col("reward_after").isNull(), "removed"),
        (F.col("is_regranted"), "regranted"),
        (F.col("id_solicitud").isNotNull(), "already_present"),
    ]
    status = first_match(status_rules, "untouched").alias("status")
    amount_cols = ("reward_before", "borrowed_after", "reward_after")
    return (
        rewards_before.toDF("nro_cliente", "reward_before")
        .join(
            rewards_after.toDF("nro_cliente", "reward_after", "borrowed_after"),
            "nro_cliente",
            "left",
        )
        .join(request_summary, "nro_cliente", "left")
        .select("nro_cliente", status, "id_solicitud", *amount_cols)
    )

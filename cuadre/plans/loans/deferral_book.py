"""A persisted repayment schedule to which each deferral request is applied exactly once.

Deferrals are not idempotent: replaying one extends its loan again. Each request is therefore logged
in the same release that applies it, and logged requests are skipped.

A deferral only affects a loan's last instalment, so last instalments are stored separately,
partitioned by loan ID range, and only the partitions of the requested loans are rewritten. Earlier
instalments, the bulk of the data, are append-only. The logs are partitioned by request ID range.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.defaults import RUN_DATE
from cuadre.operators.changes import upsert
from cuadre.operators.joins import lookup
from cuadre.plans.loans.deferral import (
    APPLIED,
    OVERFLOWS,
    REQUEST_COLUMNS,
    record_overflows,
)
from cuadre.plans.loans.deferral_rules import (
    DEFERRAL_REQUEST,
    LOAN,
    LOANS,
    SCHEDULE,
    DeferralRules,
    apply_deferrals,
    chain_deferrals,
    is_accepted,
    validate_requests,
    get_last_instalments,
    get_loan_terms,
    schedule_end_columns,
    with_waiver,
)
from cuadre.plans.runs import RunResult, report, run_recovery_drill
from cuadre.sources.schemas import INSTALMENT_KEY
from cuadre.sources.scratch import materialize
from cuadre.sources.tables import Source, Tables
from cuadre.sources.warehouse import (
    Output,
    Release,
    Warehouse,
    key_block,
    collect_partitions,
)

QUARANTINE = "deferrals_refused"

_LAST_PARTITION_PREFIX = "last-"
_EARLIER_PARTITION = "earlier"


def book_requests(
    requests: DataFrame,
    release: Release,
    tables: Tables,
    run_date: date,
    rules: DeferralRules,
) -> tuple[dict[str, DataFrame], int]:
    """Apply unprocessed deferral requests in request ID order.

    Returns the new log entries and the number of deferrals that overflowed. The first call
    bootstraps from the source schedule. After that, the stored schedule is the source of truth.
    """
    warehouse = release.warehouse
    log_partition = key_block("id_solicitud")
    pending = _get_unprocessed_requests(
        requests.filter(F.col("tipo") == DEFERRAL_REQUEST), warehouse, log_partition
    )
    last_instalments = _read_last_instalments(
        release, tables, collect_partitions(pending, _last_instalment_partition())
    )
    affected_instalments = materialize(
        last_instalments.join(pending.select(LOAN).distinct(), LOAN, "semi")
    )
    customers = pending.select("nro_cliente").distinct()
    loans = materialize(
        lookup(tables[LOANS], customers, ["nro_cliente"], [LOAN], "semi")
    )
    validated = materialize(
        validate_requests(
            pending,
            _get_terms_with_overflows(
                tables, warehouse, loans, affected_instalments, rules
            ),
        )
    )

    accepted = validated.filter(is_accepted())
    accepted_with_waiver = with_waiver(
        accepted, "id_solicitud", loans, run_date.year - 1, rules
    )
    deferrals = materialize(chain_deferrals(accepted_with_waiver))
    updated_instalments = materialize(apply_deferrals(affected_instalments, deferrals))
    new_last_instalments = get_last_instalments(updated_instalments)
    release.replace_partitions(
        SCHEDULE,
        upsert(last_instalments, new_last_instalments, [LOAN]),
        _last_instalment_partition(),
    )
    release.append(
        SCHEDULE,
        updated_instalments.join(new_last_instalments, list(INSTALMENT_KEY), "anti"),
        _EARLIER_PARTITION,
    )

    product = F.col("product.label").alias("tipo_credito")
    log_entries = {
        APPLIED: deferrals.select(*REQUEST_COLUMNS, *schedule_end_columns()),
        QUARANTINE: validated.filter(~is_accepted()).select(*REQUEST_COLUMNS, product),
    }
    logs = {
        table: release.append_partitions(table, df, log_partition)
        for table, df in log_entries.items()
    }
    return logs, record_overflows(deferrals, release, replace=False)


def summarize_deferred_loans(warehouse: Warehouse) -> DataFrame:
    """Return the applied request count and current last instalment for each deferred loan."""
    request_counts = (
        warehouse.read(APPLIED)
        .groupBy(LOAN)
        .agg(F.count("*").alias("requests_applied"))
    )
    last_instalments = warehouse.read(
        SCHEDULE, warehouse.partitions(SCHEDULE).keys() - {_EARLIER_PARTITION}
    )
    return request_counts.join(last_instalments, LOAN).select(
        LOAN,
        "requests_applied",
        F.col("nro_cuota").alias("last_number"),
        F.col("fecha_venc_cuota").alias("last_due"),
        F.col("valor_cuota").alias("last_amount"),
    )


def run_deferral_book(
    tables: Tables,
    warehouse: Warehouse,
    *,
    run_date: date = RUN_DATE,
    made_before: date | None = None,
    rules: DeferralRules = DeferralRules(),
) -> RunResult:
    """Apply new requests to the stored schedule, optionally only those before ``made_before``."""
    requests = tables["solicitud"]
    if made_before is not None:
        requests = requests.filter(F.col("fecha_solicitud") < F.lit(made_before))
    with warehouse.release() as release:
        logs, overflow_count = book_requests(requests, release, tables, run_date, rules)
    metrics = {"applied": release.rows(APPLIED), "refused": release.rows(QUARANTINE)}
    return report("deferral book", release, logs, **metrics, overflowed=overflow_count)


def deferral_restart(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    first_run_before: date = date(2026, 7, 1),
) -> DataFrame:
    """Apply the early requests, run a recovery drill on all requests, and reconcile each loan.

    The failure is injected after the new instalments are written and before requests are logged.
    """
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    run_deferral_book(tables, warehouse, made_before=first_run_before)
    run_recovery_drill(
        partial(run_deferral_book, tables), warehouse, stop_before=APPLIED
    )
    counts_before = (
        tables[SCHEDULE].groupBy(LOAN).agg(F.count("*").alias("rows_before"))
    )
    counts_after = (
        warehouse.read(SCHEDULE).groupBy(LOAN).agg(F.count("*").alias("rows_after"))
    )
    loans = (
        summarize_deferred_loans(warehouse)
        .join(counts_before, LOAN)
        .join(counts_after, LOAN)
    )
    return loans.select(
        LOAN, "requests_applied", "rows_before", "rows_after", "last_number"
    )


def _last_instalment_partition() -> Column:
    return F.concat(F.lit(_LAST_PARTITION_PREFIX), key_block(LOAN).cast("string"))


def _get_unprocessed_requests(
    requests: DataFrame, warehouse: Warehouse, log_partition: Column
) -> DataFrame:
    """Deduplicate requests and exclude those already logged as applied or quarantined."""
    partitions = collect_partitions(requests, log_partition)
    unprocessed = requests.dropDuplicates(["id_solicitud"])
    for table in filter(warehouse.has, (APPLIED, QUARANTINE)):
        unprocessed = unprocessed.join(
            warehouse.read(table, partitions), "id_solicitud", "anti"
        )
    return materialize(unprocessed)


def _get_terms_with_overflows(
    tables: Tables,
    warehouse: Warehouse,
    loans: DataFrame,
    last_instalments: DataFrame,
    rules: DeferralRules,
) -> DataFrame:
    """Return loan terms, keeping ``had_value`` true for loans that overflowed in earlier runs."""
    terms = get_loan_terms(tables, loans, last_instalments, rules)
    if not warehouse.has(OVERFLOWS):
        return terms
    overflowed_loans = (
        warehouse.read(OVERFLOWS).select(LOAN, F.lit(True).alias("was_lost")).distinct()
    )
    return terms.join(overflowed_loans, LOAN, "left").withColumn(
        "had_value", F.nvl("was_lost", "had_value")
    )


def _read_last_instalments(
    release: Release, tables: Tables, partitions: list[str]
) -> DataFrame:
    """Read the last instalments in ``partitions``.

    On the initial load, write the source's earlier instalments and return all last instalments.
    """
    warehouse = release.warehouse
    if _EARLIER_PARTITION in warehouse.partitions(SCHEDULE):
        return warehouse.read(SCHEDULE, partitions)
    if warehouse.has(SCHEDULE):
        raise ValueError(
            f"{warehouse.root.path} holds a schedule that has no log of its requests"
        )
    last_instalments = materialize(get_last_instalments(tables[SCHEDULE]))
    earlier_instalments = tables[SCHEDULE].join(
        last_instalments, list(INSTALMENT_KEY), "anti"
    )
    release.append(SCHEDULE, earlier_instalments, _EARLIER_PARTITION)
    return last_instalments

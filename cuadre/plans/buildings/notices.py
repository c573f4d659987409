"""Cut-off notices and fines for flats with no fee payment for the previous one or two months.

The fine is one UF per unpaid month. Published bills are always the source bills with all fines
charged to date applied. Notices, fines and bills are partitioned by period, so a run overwrites
only its own period and periods whose bills have changed. Change detection reads only new source
files. A file that arrives during a run is deferred entirely to the next run.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.defaults import FEE_PERIOD, UF_VALUE
from cuadre.functions.dates import format_date
from cuadre.functions.identifiers import run_grouped
from cuadre.functions.money import truncated_blocks
from cuadre.functions.periods import (
    INVALID_PARTITION,
    is_valid_period,
    period_partition,
    validate_period,
)
from cuadre.functions.rules import first_match
from cuadre.functions.text import compact_name, concat_non_null
from cuadre.operators.changes import update_by_key, upsert
from cuadre.operators.joins import fits_broadcast, lookup
from cuadre.operators.ordering import sort_for_report
from cuadre.plans.buildings.bills import BILLS, PAYMENTS, PERIOD, with_arrears
from cuadre.plans.runs import RunResult, report
from cuadre.sources.digests import find_changed_partitions, compute_partition_digests
from cuadre.sources.schemas import BILL_KEY, FLAT_KEY, PERSON_NAMES
from cuadre.sources.scratch import materialize
from cuadre.sources.tables import Source, Tables
from cuadre.sources.warehouse import Output, Release, Warehouse, collect_partitions

NOTICES = "gasto_comun_pago_cero"
INVALID_BILLS = "bills_set_aside"
CHARGED_FINES = "fee_fines_charged"
BILL_FILES = "bill_files"
FINE_COLUMN = "valor_multa_pago_cero"
# Name of the result table that records the merge action for each notice.
MERGE_LOG = "merge_log"

# Notice text, and the prefix for the cut-off date appended after a second unpaid month.
CUT_OFF_WARNING = "Se realizara el corte del combustible y agua"
CUT_OFF_DATE_PREFIX = " a contar del "

_MAY_CLOSED_ON = date(2026, 6, 1)
_PUBLISHED_MARKER = "published bills"


def build_notices(
    tables: Tables, uf_value: int, periods: Sequence[int] | None = None
) -> DataFrame:
    """Build a notice for each bill in arrears in ``periods`` (default: all).

    Bills whose administrator or payer is missing from ``persona`` are excluded.
    """
    for period in periods or ():
        validate_period(period)
    if not isinstance(uf_value, int) or uf_value <= 0:
        raise ValueError(
            f"the UF must be worth a positive number of pesos, not {uf_value!r}"
        )
    tables.require(BILLS, PAYMENTS, "persona")

    unpaid_periods = F.col("unpaid_periods")
    bills = with_arrears(tables, periods).filter(unpaid_periods > 0)
    if not fits_broadcast(tables["persona"]):
        # Both lookups sample these bills, so materialize to avoid recomputing the payments join.
        bills = materialize(bills)
    for join_key, role in {
        "numrun_adm": "administrator",
        "numrun_rpgc": "payer",
    }.items():
        people = tables["persona"].select(
            F.col("numrun").alias(join_key),
            F.struct("dv_run", *PERSON_NAMES).alias(role),
        )
        bills = lookup(bills, people, [join_key], BILL_KEY)
    cut_off_suffix = F.when(
        unpaid_periods > 1,
        concat_non_null(F.lit(CUT_OFF_DATE_PREFIX), format_date("fecha_pago_gc")),
    )
    return bills.select(
        PERIOD,
        "id_edif",
        "nombre_edif",
        run_grouped("numrun_adm", "administrator.dv_run").alias("run_administrador"),
        _person_name("administrator").alias("nombre_admnistrador"),
        "nro_depto",
        run_grouped("numrun_rpgc", "payer.dv_run").alias("run_responsable_pago_gc"),
        _person_name("payer").alias("nombre_responsable_pago_gc"),
        (unpaid_periods.cast("bigint") * uf_value).alias(FINE_COLUMN),
        concat_non_null(F.lit(CUT_OFF_WARNING), cut_off_suffix).alias("observacion"),
    )


def fined_bills(bills: DataFrame) -> DataFrame:
    """Return the bills with a positive fine, including their billing date range."""
    fined = bills.filter(F.col("multa_gc") > 0)
    return fined.select(*BILL_KEY, "fecha_desde_gc", "fecha_hasta_gc", "multa_gc")


def run_fee_period(
    tables: Tables,
    warehouse: Warehouse,
    *,
    period: int = FEE_PERIOD,
    uf_value: int = UF_VALUE,
    charge: bool = True,
) -> RunResult:
    """Overwrite one period's notices and, if ``charge`` is set, apply their fines to its bills."""
    if charge:
        tables.pin(BILLS)
    notices = build_notices(tables, uf_value, [period])
    with warehouse.release() as release:
        outputs = {NOTICES: release.replace_partition(NOTICES, notices, period)}
        if charge:
            outputs[BILLS] = _charge_bills(tables, outputs[NOTICES], period, release)
    return report(
        "fee period", release, outputs, period=period, notices=release.rows(NOTICES)
    )


def run_fee_notice_merge(
    tables: Tables,
    warehouse: Warehouse,
    *,
    periods: Sequence[int],
    uf_value: int = UF_VALUE,
) -> RunResult:
    """Recompute and upsert the notices for ``periods``, without deleting existing notices."""
    incoming = materialize(build_notices(tables, uf_value, periods))
    with warehouse.release() as release:
        existing = warehouse.read_or_empty(NOTICES, incoming.schema, periods)
        upserted = upsert(existing, incoming, BILL_KEY)
        merged = release.replace_partitions(NOTICES, upserted, F.col(PERIOD))
    action = first_match(
        [
            (F.col("is_incoming").isNull(), "kept"),
            (F.col("previous_fine").isNull(), "inserted"),
        ],
        "updated",
    )
    keys = list(BILL_KEY)
    merge_log = (
        merged.join(
            existing.select(*keys, F.col(FINE_COLUMN).alias("previous_fine")),
            keys,
            "left",
        )
        .join(incoming.select(*keys, F.lit(True).alias("is_incoming")), keys, "left")
        .select(*keys, action.alias("merge_action"), FINE_COLUMN, "previous_fine")
    )
    outputs = {NOTICES: merged, MERGE_LOG: merge_log}
    return report("fee notice merge", release, outputs, notices=release.rows(NOTICES))


def run_fee_notice_backfill(
    tables: Tables, warehouse: Warehouse, *, uf_value: int = UF_VALUE
) -> RunResult:
    """Overwrite the notices of every billed period and quarantine bills with an invalid period.

    All periods are computed in one pass and published atomically, so a failed run is safe to retry.
    """
    new_notices = build_notices(tables, uf_value)
    invalid_bills = tables[BILLS].filter(~is_valid_period(F.col(PERIOD)))
    stored_periods = [int(name) for name in warehouse.partitions(NOTICES)]
    periods_to_clear = collect_partitions(
        tables[BILLS].filter(F.col(PERIOD).isin(stored_periods)), F.col(PERIOD)
    )
    with warehouse.release() as release:
        notices = release.replace_partitions(
            NOTICES, new_notices, F.col(PERIOD), clearing=periods_to_clear
        )
        quarantined = release.replace(INVALID_BILLS, invalid_bills)
    return report(
        "fee notice backfill",
        release,
        {NOTICES: notices, INVALID_BILLS: quarantined},
        notices=release.rows(NOTICES),
        set_aside=release.rows(INVALID_BILLS),
    )


def unpaid_fee_notices(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    period: int = FEE_PERIOD,
    uf_value: int = UF_VALUE,
) -> DataFrame:
    """Issue a period's notices with :func:`run_fee_period`; sort them by building name and flat."""
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    result = run_fee_period(
        tables, warehouse, charge=False, period=period, uf_value=uf_value
    )
    return sort_for_report(
        result.tables[NOTICES], "nombre_edif", "nro_depto", "id_edif"
    )


def unpaid_fee_fines(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    period: int = FEE_PERIOD,
    uf_value: int = UF_VALUE,
) -> DataFrame:
    """Run :func:`run_fee_period` and return the period's fined bills."""
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    result = run_fee_period(tables, warehouse, period=period, uf_value=uf_value)
    return sort_for_report(fined_bills(result.tables[BILLS]), *FLAT_KEY)


def fee_period_rerun(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    periods: Sequence[int] = (202604, FEE_PERIOD),
    closed_on: date = _MAY_CLOSED_ON,
    uf_value: int = UF_VALUE,
) -> DataFrame:
    """Run each period on payments loaded before ``closed_on``, then rerun the last on all payments.

    Returns every bill that received a notice, with the notice's fine (null if withdrawn) and the
    fine charged on the bill.
    """
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    snapshot = tables.as_loaded_before(PAYMENTS, closed_on)
    for period in periods:
        run_fee_period(snapshot, warehouse, period=period, uf_value=uf_value)
    # Additional payments can only withdraw notices, so the rerun cannot add keys to this set.
    notice_keys = warehouse.read(NOTICES, periods).select(*BILL_KEY)
    run_fee_period(tables, warehouse, period=periods[-1], uf_value=uf_value)
    return (
        notice_keys.join(warehouse.read(NOTICES, periods), list(BILL_KEY), "left")
        .join(warehouse.read(BILLS, periods), list(BILL_KEY))
        .select(*BILL_KEY, FINE_COLUMN, "multa_gc")
    )


def fee_notice_upsert(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    periods: Sequence[int] = (FEE_PERIOD, 202606),
    closed_on: date = _MAY_CLOSED_ON,
    uf_value: int = UF_VALUE,
) -> DataFrame:
    """Issue the first period's notices, then upsert the recomputed notices for all ``periods``.

    The initial run uses only payments loaded before ``closed_on``. Returns each notice's merge
    action (inserted, updated or kept) with its previous and current fine.
    """
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    snapshot = tables.as_loaded_before(PAYMENTS, closed_on)
    run_fee_period(
        snapshot, warehouse, period=periods[0], uf_value=uf_value, charge=False
    )
    result = run_fee_notice_merge(tables, warehouse, periods=periods, uf_value=uf_value)
    return result.tables[MERGE_LOG]


def fee_notice_backfill(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    uf_value: int = UF_VALUE,
) -> DataFrame:
    """Run :func:`run_fee_notice_backfill`; return each notice's unpaid months and fine."""
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    notices = run_fee_notice_backfill(tables, warehouse, uf_value=uf_value).tables[
        NOTICES
    ]
    unpaid_periods = (
        truncated_blocks(F.col(FINE_COLUMN), uf_value)
        .cast("int")
        .alias("unpaid_periods")
    )
    return notices.select(*BILL_KEY, unpaid_periods, FINE_COLUMN)


def _person_name(role: str) -> Column:
    return compact_name(*(f"{role}.{part}" for part in PERSON_NAMES))


def _charge_bills(
    tables: Tables, notices: DataFrame, period: int, release: Release
) -> DataFrame:
    """Charge a period's fines, refresh the stored bills, and return that period's bills.

    Fines are overwritten, never accumulated, and remain even if a later run withdraws the notice.
    """
    warehouse = release.warehouse
    incoming = notices.select(*BILL_KEY, F.col(FINE_COLUMN).alias("multa_gc"))
    existing = warehouse.read_or_empty(CHARGED_FINES, incoming.schema, [period])
    merged = release.replace_partition(
        CHARGED_FINES, upsert(existing, incoming, BILL_KEY), period
    )

    partition = period_partition(F.col(PERIOD))
    digests = compute_partition_digests(tables, BILLS, partition, release, BILL_FILES)
    changed = find_changed_partitions(
        warehouse.mark(_PUBLISHED_MARKER) or {}, digests
    ) - {str(period)}
    release.mark(_PUBLISHED_MARKER, digests)

    def needs_refresh(period_col: Column) -> Column:
        is_listed = period_col.isin(period, *map(int, changed - {INVALID_PARTITION}))
        return (
            is_listed | ~is_valid_period(period_col)
            if INVALID_PARTITION in changed
            else is_listed
        )

    fines = merged.unionByName(
        warehouse.read_or_empty(CHARGED_FINES, incoming.schema, changed)
    )
    bills = update_by_key(tables.of_periods(BILLS, needs_refresh), fines, BILL_KEY)
    stored_bills = release.replace_partitions(
        BILLS, bills, partition, clearing=[period, *changed]
    )
    return stored_bills.filter(F.col(PERIOD) == period)

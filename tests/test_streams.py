"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cuadre.plans.buildings.bills import BILLS, PAYMENTS
from cuadre.plans.cards.levy import advance_levy_summary
from cuadre.plans.cards.points import (
    PointsRules,
    member_transactions,
    build_points_detail,
)
from cuadre.plans.cards.transactions import TRANSACTIONS
from cuadre.plans.loans.deferral_book import APPLIED, QUARANTINE, run_deferral_book
from cuadre.plans.loans.deferral_rules import SCHEDULE
from cuadre.plans.runs import FaultInjectingWarehouse
from cuadre.sources.folders import Folder
from cuadre.sources.schemas import TRANSACTION_KEY
from cuadre.sources.tables import Tables
from cuadre.sources.warehouse import Warehouse
from cuadre.streaming import advances, ingest, payments, points, requests
from cuadre.streaming.feeds import Feed
from tests.awkward import generate_edge_case_rows
from tests.support import make_arrow_table, codes, make_tables, make_records, rows_of

# In the edge-case tables, card 0 belongs to bonus customer 0 and type 3 is a regular cash advance.
ROWS = generate_edge_case_rows()
CUSTOMER_RUN, ADVANCE = 12_345_678, 3
MIDNIGHT = datetime(2025, 4, 1)


class StreamHarness:
    """Run streaming queries against a file feed, the static edge-case tables and a warehouse."""

    def __init__(self, spark, awkward, folder: Path, warehouse: Warehouse) -> None:
        self.tables = Tables(spark, awkward)
        self.warehouse = warehouse
        self.feed = Feed(str(folder), files_per_batch=1)

    def deliver(self, table: str, *files: list[dict]) -> None:
        folder = Path(self.feed.folder, table)
        folder.mkdir(parents=True, exist_ok=True)
        for rows in files:
            pq.write_table(make_arrow_table(table, rows), folder / f"{uuid4()}.parquet")

    def deliver_shuffled(self, table: str) -> None:
        """Write two files of out-of-order rows, with duplicates within and across files."""
        self.deliver(table, ROWS[table][0::2], ROWS[table][1::2])

    def run(self, start_query, warehouse: Warehouse | None = None) -> Warehouse:
        start_query(
            self.tables, self.feed, warehouse or self.warehouse
        ).awaitTermination()
        return self.warehouse


@pytest.fixture
def harness(spark, awkward, tmp_path, warehouse) -> StreamHarness:
    return StreamHarness(spark, awkward, tmp_path / "feed", warehouse)


def make_card_advances(*rows: tuple[int, int]) -> list[dict]:
    """Build cash advance records for card 0 from (minutes after ``MIDNIGHT``, amount) pairs."""
    return make_records(
        "nro_tarjeta nro_transaccion fecha_transaccion cod_tptran_tarjeta monto_transaccion "
        "monto_total_transaccion fecha_carga",
        *(
            (
                0,
                minutes,
                MIDNIGHT + timedelta(minutes=minutes),
                ADVANCE,
                amount,
                amount,
                MIDNIGHT,
            )
            for minutes, amount in rows
        ),
    )


def fail_after_publishing(monkeypatch) -> None:
    """Inject a failure after a micro-batch is published but before Spark checkpoints the commit."""
    create_text = Folder.create_text

    def create_text_then_fail(*args):
        create_text(*args)
        raise OSError("stopped for the test")

    monkeypatch.setattr(Folder, "create_text", create_text_then_fail)


def test_ingest_is_exactly_once_after_failure_between_table_writes(harness):
    harness.deliver_shuffled(TRANSACTIONS)
    failing_warehouse = FaultInjectingWarehouse(harness.warehouse, ingest.QUARANTINE)
    with pytest.raises(StreamingQueryException):
        harness.run(ingest.start_transaction_ingest, failing_warehouse)
    assert not harness.warehouse.has(ingest.CLEAN)

    warehouse = harness.run(ingest.start_transaction_ingest)
    clean_df = warehouse.read(ingest.CLEAN)
    quarantined_df = warehouse.read(ingest.QUARANTINE)
    distinct_rows = rows_of(harness.tables[TRANSACTIONS].distinct())
    assert (
        rows_of(clean_df.drop("numrun").union(quarantined_df.drop("status")))
        == distinct_rows
    )
    assert clean_df.filter("numrun IS NULL OR fecha_transaccion IS NULL").isEmpty()
    totals = rows_of(ingest.get_ingest_totals(warehouse), "status", "transactions")
    assert {status for status, _ in totals} == {
        "clean",
        "no_date",
        "no_customer",
        "no_type",
    }
    assert sum(count for _, count in totals) == len(distinct_rows)


def test_streaming_points_match_batch_after_micro_batch_replay(harness, monkeypatch):
    harness.deliver_shuffled(TRANSACTIONS)
    fail_after_publishing(monkeypatch)
    with pytest.raises(StreamingQueryException):
        harness.run(points.start_card_points)
    monkeypatch.undo()

    streamed_df = points.customer_year_points(harness.run(points.start_card_points))
    transactions_df = member_transactions(harness.tables, 2025, PointsRules())
    detail_df = build_points_detail(transactions_df, harness.tables, PointsRules())
    batch_df = detail_df.groupBy("numrun").agg(
        F.sum("puntos_allthebest").alias("points")
    )
    nonzero_points_df = streamed_df.filter("points_year = 2025 AND points != 0")
    assert rows_of(nonzero_points_df, "numrun", "points") == rows_of(
        batch_df.filter("points != 0")
    )


def test_late_refund_updates_one_tier_crossing_and_retracts_the_others(harness):
    def ingest_and_get_crossings(*rows):
        harness.deliver(TRANSACTIONS, make_card_advances(*rows))
        crossings_df = points.tier_crossings(harness.run(points.start_tier_crossings))
        return rows_of(crossings_df, "threshold", "nro_transaccion", "running_total")

    expected = [(500_000, 10, 750_000), (700_001, 10, 750_000), (900_001, 20, 950_000)]
    assert ingest_and_get_crossings((10, 750_000), (20, 200_000)) == expected
    assert ingest_and_get_crossings((20, 200_000), (30, 50_000)) == expected
    assert ingest_and_get_crossings((5, -500_000)) == [(500_000, 30, 500_000)]
    assert ingest_and_get_crossings((6, -1)) == []


def test_streaming_levy_matches_batch_where_a_band_applies(spark, harness):
    harness.deliver_shuffled(TRANSACTIONS)
    warehouse = harness.run(advances.start_advance_levy)
    streamed_df = advances.monthly_levy(warehouse)
    columns = "mes_anno", "tipo_transaccion", "aporte_total_abif"
    levied_in_2026 = "mes_anno LIKE '%2026' AND aporte_total_abif != 0"
    batch_df = advance_levy_summary(spark, harness.tables).filter(levied_in_2026)
    assert rows_of(streamed_df.filter(levied_in_2026), *columns) == rows_of(
        batch_df, *columns
    )
    for table, count_col in {
        advances.LEVIED: "levied",
        advances.QUARANTINE: "set_aside",
    }.items():
        keys = rows_of(warehouse.read(table), *TRANSACTION_KEY)
        assert (
            0
            < len(keys)
            == len(set(keys))
            == streamed_df.agg(F.sum(count_col)).first()[0]
        )


def test_late_advance_merges_two_sessions_across_month_boundary(harness):
    harness.deliver(
        TRANSACTIONS,
        make_card_advances((-31, 1), (-1, 2), (59, 4), (60, None), (91, 16)),
    )
    assert (
        rows_of(advances.advance_bursts(harness.run(advances.start_advance_bursts)))
        == []
    )

    harness.deliver(TRANSACTIONS, make_card_advances((29, 32), (59, 4)))
    bursts_df = advances.advance_bursts(harness.run(advances.start_advance_bursts))
    first_at = datetime(2025, 3, 31, 23, 29)
    last_at = datetime(2025, 4, 1, 1)
    assert rows_of(bursts_df) == [(0, first_at, last_at, 5, 39)]


def test_enrolment_counts_each_request_once_after_micro_batch_replay(
    harness, monkeypatch
):
    def make_reward_requests(*rows):
        columns = "id_solicitud fecha_solicitud run_ingresado tipo"
        return make_records(
            columns, *((n, datetime(2026, 1, d), run, "PREMIO") for n, d, run in rows)
        )

    # Synthetic requests: the customer's RUN (national ID) in two formats, and one invalid RUN.
    first_batch = make_reward_requests((1, 20, f"{CUSTOMER_RUN}-K"), (2, 21, "later"))
    harness.deliver("solicitud", first_batch)
    fail_after_publishing(monkeypatch)
    with pytest.raises(StreamingQueryException):
        harness.run(requests.start_loyalty_enrolment)
    monkeypatch.undo()

    harness.deliver(
        "solicitud", first_batch + make_reward_requests((3, 10, "12.345.678 k"))
    )
    warehouse = harness.run(requests.start_loyalty_enrolment)
    assert rows_of(requests.loyalty_enrolments(warehouse)) == [
        (0, 3, datetime(2026, 1, 10), 2)
    ]
    assert rows_of(warehouse.read(requests.QUARANTINE), "refusal") == [("invalid_run",)]


def test_streaming_deferrals_match_batch(spark, harness):
    sorted_requests = sorted(ROWS["solicitud"], key=lambda row: row["id_solicitud"])
    for rows in (sorted_requests[:200], sorted_requests[150:]):
        harness.deliver("solicitud", rows)
        stream_warehouse = harness.run(requests.start_deferral_requests)
    batch_warehouse = Warehouse(spark)
    run_deferral_book(harness.tables, batch_warehouse)
    for table in (SCHEDULE, APPLIED, QUARANTINE):
        assert rows_of(stream_warehouse.read(table)) == rows_of(
            batch_warehouse.read(table)
        )


def test_late_bill_sliding_windows_match_brute_force(harness):
    specialty_ids = {
        row["codigo"] for row in ROWS["catalogo"] if row["tabla"] == "especialidad"
    }
    delays = defaultdict(dict)
    for visit in ROWS["atencion"]:
        if (
            visit.get("esp_id") in specialty_ids
            and {"fecha_pago", "fecha_venc_pago"} <= visit.keys()
        ):
            paid_date = visit["fecha_pago"].date()
            due_date = visit["fecha_venc_pago"].date()
            for weeks in range(4):
                window_start = paid_date - timedelta(
                    days=paid_date.weekday(), weeks=weeks
                )
                delays[window_start, visit["esp_id"]][visit["ate_id"]] = max(
                    (paid_date - due_date).days, 0
                )
    expected = [
        (
            *window_key,
            len(days_late),
            sum(map(bool, days_late.values())),
            sum(days_late.values()),
        )
        for window_key, days_late in sorted(delays.items())
    ]
    harness.deliver_shuffled("atencion")
    warehouse = harness.run(payments.start_late_bill_monitor)
    assert rows_of(payments.late_bill_spans(warehouse)) == expected


def test_payments_are_matched_to_bills_regardless_of_arrival_order(harness):
    def ingest_and_get_statuses(bill_rows, payment_rows):
        key_cols = "anno_mes_pcgc id_edif nro_depto"
        harness.deliver(
            BILLS,
            make_records(
                f"{key_cols} monto_total_gc", *((202605, 1, *b) for b in bill_rows)
            ),
        )
        rows = ((202605, 1, *payment) for payment in payment_rows)
        harness.deliver(PAYMENTS, make_records(f"{key_cols} monto_cancelado", *rows))
        status_df = payments.bill_payment_status(
            harness.run(payments.start_fee_payment_match)
        )
        return rows_of(status_df, "nro_depto", "payments", "paid_amount", "status")

    assert ingest_and_get_statuses(
        bill_rows=[(1, 100), (2, 100)], payment_rows=[(1, 60), (3, None), (4, 5)]
    ) == [
        (1, 1, 60, "short"),
        (2, 0, 0, "unpaid"),
    ]
    assert ingest_and_get_statuses(
        bill_rows=[(3, None)], payment_rows=[(1, 60), (1, 40)]
    ) == [
        (1, 2, 100, "paid"),
        (2, 0, 0, "unpaid"),
        (3, 1, 0, "paid"),
    ]


def test_stream_fails_to_restart_if_checkpoint_is_missing(harness):
    harness.deliver("solicitud", [])
    with harness.warehouse.release() as release:
        release.mark("deferral_requests", 4)
    with pytest.raises(RuntimeError, match="checkpoint is gone"):
        harness.run(requests.start_deferral_requests)


# Ten IDs, reused for every entity and spaced so that each falls in its own key range partition.
SPARSE_CUSTOMER_IDS = [i * 9_000_000 for i in range(1, 11)]


def make_sparse_customer_tables(spark) -> Tables:
    catalog_entries = {
        "tipo_cliente": "Pensionado",
        "credito": "Consumo",
        "especialidad": "General",
    }
    return make_tables(
        spark,
        catalogo=[
            row for name, entry in catalog_entries.items() for row in codes(name, entry)
        ],
        cliente=make_records(
            "nro_cliente numrun dvrun cod_tipo_cliente",
            *((n, n, "1", 1) for n in SPARSE_CUSTOMER_IDS),
        ),
        tarjeta_cliente=make_records(
            "nro_tarjeta numrun", *((n, n) for n in SPARSE_CUSTOMER_IDS)
        ),
        credito_cliente=make_records(
            "nro_solic_credito nro_cliente cod_credito",
            *((n, n, 1) for n in SPARSE_CUSTOMER_IDS),
        ),
        cuota_credito_cliente=make_records(
            "nro_solic_credito nro_cuota", *((n, 1) for n in SPARSE_CUSTOMER_IDS)
        ),
    )


def make_sparse_customer_row(
    customer_id: int, batch_index: int, request_type: str | None
) -> dict:
    """Build a row with columns for every feed, dated in a year unique to the given customer."""
    event_time = datetime(
        2000 + SPARSE_CUSTOMER_IDS.index(customer_id), 6, 1 + batch_index
    )
    return {
        **dict.fromkeys(
            ("nro_tarjeta", "nro_cliente", "nro_solic_credito", "id_edif"), customer_id
        ),
        **dict.fromkeys(
            ("nro_transaccion", "id_solicitud", "ate_id", "nro_depto"),
            customer_id + batch_index,
        ),
        **dict.fromkeys(
            ("fecha_transaccion", "fecha_carga", "fecha_solicitud"), event_time
        ),
        **dict.fromkeys(("fecha_venc_pago", "fecha_pago"), event_time),
        "anno_mes_pcgc": 202601,
        "esp_id": 1,
        "monto_transaccion": 600_000,
        "tipo": request_type,
        "run_ingresado": f"{customer_id}-1",
        "cuotas_postergar": 1,
    }


@pytest.mark.parametrize(
    ("start", "fed", "kind"),
    [
        (points.start_card_points, [TRANSACTIONS], None),
        (points.start_tier_crossings, [TRANSACTIONS], None),
        (requests.start_loyalty_enrolment, ["solicitud"], "PREMIO"),
        (requests.start_deferral_requests, ["solicitud"], "POSTERGACION"),
        (payments.start_late_bill_monitor, ["atencion"], None),
        (payments.start_fee_payment_match, [BILLS, PAYMENTS], None),
    ],
)
def test_single_row_micro_batch_reads_or_rewrites_few_files(
    spark, harness, monkeypatch, start, fed, kind
):
    def list_stored_files() -> set[str]:
        tables = filter(warehouse.has, warehouse.root.names())
        return {
            file
            for table in tables
            for file in original_read(warehouse, table).inputFiles()
        }

    def spy_read(*args):
        touched_files.update(original_read(*args).inputFiles())
        return original_read(*args)

    harness.tables, warehouse = make_sparse_customer_tables(spark), harness.warehouse
    for table in fed:
        harness.deliver(
            table,
            [
                make_sparse_customer_row(customer_id, 0, kind)
                for customer_id in SPARSE_CUSTOMER_IDS
            ],
        )
    harness.run(start)
    original_read, touched_files = Warehouse.read, set()
    initial_files = list_stored_files()

    monkeypatch.setattr(Warehouse, "read", spy_read)
    harness.deliver(
        fed[-1], [make_sparse_customer_row(SPARSE_CUSTOMER_IDS[0], 1, kind)]
    )
    harness.run(start)
    touched_files |= initial_files - list_stored_files()
    assert 0 < len(touched_files) <= len(initial_files) / 5

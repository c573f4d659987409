"""Tests for fee notices and fines, using synthetic flats and people."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cuadre.plans.buildings.bills import BILLS, PAYMENTS, PERIOD
from cuadre.plans.buildings.notices import (
    BILL_FILES,
    FINE_COLUMN,
    INVALID_BILLS,
    NOTICES,
    CUT_OFF_WARNING,
    run_fee_notice_backfill,
    run_fee_notice_merge,
    run_fee_period,
)
from cuadre.plans.published import billed_periods_report, fined_bills_report
from cuadre.plans.runs import SimulatedFailure, FaultInjectingWarehouse
from cuadre.sources.tables import Tables
from tests.support import (
    make_arrow_table,
    make_tables,
    write_and_reload_tables,
    make_records,
    rows_of,
    unreadable,
)

FLATS = (1, 2, 3)
ALL_PAID = [(period, flat) for period in (202603, 202604) for flat in FLATS]


def make_building_tables(spark, *payments):
    """Build bills for three flats (April, May, invalid month 13) and (period, flat) payments."""
    return make_tables(
        spark,
        persona=make_records("numrun dv_run", (1_234_567, "k")),
        gasto_comun=make_records(
            "anno_mes_pcgc id_edif nro_depto numrun_adm numrun_rpgc fecha_pago_gc multa_gc",
            *(
                (period, 1, flat, 1_234_567, 1_234_567, date(2026, 6, 5), 500)
                for period in (202604, 202605, 202613)
                for flat in FLATS
            ),
        ),
        pago_gasto_comun=make_records(
            "anno_mes_pcgc nro_depto id_edif", *((*p, 1) for p in payments)
        ),
    )


def test_fine_depends_on_unpaid_months_and_other_columns_are_unchanged(
    spark, warehouse
):
    tables = make_building_tables(spark, (202604, 1), (202603, 2))
    run_fee_period(tables, warehouse)
    assert rows_of(
        warehouse.read(NOTICES), "nro_depto", FINE_COLUMN, "observacion"
    ) == [
        (2, 29_509, CUT_OFF_WARNING),
        (3, 59_018, f"{CUT_OFF_WARNING} a contar del 05/06/2026"),
    ]
    bills = warehouse.read(BILLS)
    assert [row[-1] for row in rows_of(bills)] == [500] * 4 + [29_509, 59_018] + [
        500
    ] * 3
    assert rows_of(bills.drop("multa_gc")) == rows_of(tables[BILLS].drop("multa_gc"))

    run_fee_period(tables, warehouse)
    assert rows_of(warehouse.read(BILLS)) == rows_of(bills)


def test_rerun_clears_period_notices_but_preserves_fines(spark, warehouse):
    for period in (202604, 202605):
        run_fee_period(
            make_building_tables(spark), warehouse, period=period, uf_value=10
        )
    run_fee_period(make_building_tables(spark, *ALL_PAID), warehouse)
    assert rows_of(warehouse.read(NOTICES), PERIOD, FINE_COLUMN) == [(202604, 20)] * 3
    assert rows_of(warehouse.read(BILLS, [202604, 202605]), "multa_gc") == [(20,)] * 6


def test_published_bills_sync_with_source_and_preserve_earlier_fines(
    spark, warehouse, tmp_path
):
    def write_source(bills):
        tables = make_building_tables(spark).replacing(**{BILLS: bills})
        return write_and_reload_tables(
            tables, tmp_path / "source", BILLS, "pago_gasto_comun", "persona"
        )

    period, flat = F.col(PERIOD), F.col("nro_depto")
    bills = make_building_tables(spark)[BILLS]
    unchanged_bills, deleted_bills = (
        bills.limit(1).withColumn(PERIOD, period - n) for n in (2, 3)
    )
    initial_tables = write_source(bills.union(unchanged_bills).union(deleted_bills))
    run_fee_period(initial_tables, warehouse, period=202604, uf_value=1)
    unchanged_files = warehouse.read(BILLS, [202602]).inputFiles()

    late_bills = bills.filter((flat == 1) & (period != 202605)).withColumn(
        "nro_depto", flat + 8
    )
    corrected_bills = bills.withColumn("monto_total_gc", F.when(flat == 2, flat * 1000))
    tables = write_source(corrected_bills.union(late_bills).union(unchanged_bills))
    run_fee_period(tables, warehouse, uf_value=10)
    published = warehouse.read(BILLS)
    assert rows_of(published.drop("multa_gc")) == rows_of(
        tables[BILLS].drop("multa_gc")
    )
    assert [row[-1] for row in rows_of(published)] == [
        500,
        2,
        2,
        2,
        500,
        20,
        20,
        20,
        *[500] * 4,
    ]
    assert warehouse.read(BILLS, [202602]).inputFiles() == unchanged_files


def test_run_on_unchanged_files_reads_only_target_partition(spark, warehouse, tmp_path):
    tables = write_and_reload_tables(
        make_building_tables(spark), tmp_path, "pago_gasto_comun", "persona"
    )
    make_building_tables(spark)[BILLS].write.partitionBy(PERIOD).parquet(
        f"{tmp_path}/{BILLS}.parquet"
    )
    run_fee_period(tables, warehouse, period=202604)
    for file in tmp_path.glob(f"{BILLS}.parquet/*=202604/*.parquet"):
        # Corrupt the file so any read fails, preserving its size and mtime.
        file_stat = file.stat()
        file.write_bytes(bytes(file_stat.st_size))
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert run_fee_period(tables, warehouse).tables[BILLS].count() == 3
    assert warehouse.read(BILLS).count() == 9


def deliver(source_dir, file_stem: str, period: int, flats=FLATS) -> None:
    """Add or overwrite a source Parquet file with one period's bills for the given flats."""
    file = source_dir / f"{BILLS}.parquet" / f"{file_stem}.parquet"
    file.parent.mkdir(exist_ok=True)
    columns = "anno_mes_pcgc id_edif nro_depto numrun_adm numrun_rpgc"
    rows = make_records(
        columns, *((period, 1, flat, 1_234_567, 1_234_567) for flat in flats)
    )
    pq.write_table(make_arrow_table(BILLS, rows), file)


@pytest.mark.parametrize("moment", [NOTICES, BILL_FILES, BILLS])
def test_file_arriving_mid_run_is_published_by_next_run(
    spark, warehouse, tmp_path, monkeypatch, moment
):
    def new_folder_with_late_file(table, schema):
        if table == moment:
            deliver(tmp_path, "late [1] 100%", 202603)
        return original_new_folder(table, schema)

    write_and_reload_tables(make_building_tables(spark), tmp_path, PAYMENTS, "persona")
    deliver(tmp_path, "may", 202605)
    original_new_folder = warehouse.new_folder
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "new_folder", new_folder_with_late_file)
        run_fee_period(Tables(spark, tmp_path), warehouse, uf_value=10)
    assert rows_of(billed_periods_report(warehouse)) == [(202605, 3, 0, 3, 60)]

    run_fee_period(Tables(spark, tmp_path), warehouse, uf_value=10)
    periods = rows_of(billed_periods_report(warehouse))
    assert periods == [(202603, 3, 0, 0, 0), (202605, 3, 0, 3, 60)]


def test_only_new_files_are_hashed_and_only_changed_periods_rewritten(
    spark, warehouse, tmp_path
):
    write_and_reload_tables(make_building_tables(spark), tmp_path, PAYMENTS, "persona")
    source_path = f"{tmp_path}/{BILLS}.parquet"
    bills = make_building_tables(spark)[BILLS]
    bills.write.partitionBy(PERIOD).parquet(source_path)
    run_fee_period(Tables(spark, tmp_path), warehouse, uf_value=10)
    initial_files = set(warehouse.read(BILLS).inputFiles())

    with unreadable(tmp_path.glob(f"{BILLS}.parquet/*/*.parquet")):
        march_bills = bills.filter(F.col(PERIOD) == 202604).withColumn(
            PERIOD, F.lit(202603)
        )
        march_bills.write.mode("append").partitionBy(PERIOD).parquet(source_path)
        run_fee_period(Tables(spark, tmp_path), warehouse, period=202603, uf_value=1)
    assert initial_files < set(warehouse.read(BILLS).inputFiles())
    lines = fined_bills_report(warehouse, periods=[202603, 202605]).collect()
    assert [(row.line_no, row.multa_gc) for row in lines] == [
        *enumerate([2] * 3 + [20] * 3, 1)
    ]


def test_bills_moved_between_source_files_are_not_rewritten(spark, warehouse, tmp_path):
    write_and_reload_tables(make_building_tables(spark), tmp_path, PAYMENTS, "persona")
    for file_stem, period in {"a": 202601, "b": 202602}.items():
        deliver(tmp_path, file_stem, period)
    run_fee_period(Tables(spark, tmp_path), warehouse)
    january_files = warehouse.read(BILLS, [202601]).inputFiles()
    for file_stem, flats in {"a": FLATS[:1], "b": FLATS[1:]}.items():
        deliver(tmp_path, file_stem, 202601, flats)
    run_fee_period(Tables(spark, tmp_path), warehouse)
    assert warehouse.read(BILLS).inputFiles() == january_files


def test_notices_are_not_published_when_bills_write_fails(spark, warehouse):
    with pytest.raises(SimulatedFailure):
        run_fee_period(
            make_building_tables(spark), FaultInjectingWarehouse(warehouse, BILLS)
        )
    assert not warehouse.has(NOTICES)


@pytest.mark.parametrize(
    "options", [{"period": 202613}, {"period": 2605}, {"uf_value": None}]
)
def test_invalid_arguments_raise_before_any_write(spark, warehouse, options):
    with pytest.raises(ValueError, match="period|UF"):
        run_fee_period(make_building_tables(spark), warehouse, **options)
    assert warehouse.root.names() == []


def test_merge_upserts_full_rows_without_deleting(spark, warehouse):
    run_fee_period(make_building_tables(spark, (202604, 3)), warehouse, charge=False)
    for _ in range(2):
        run_fee_notice_merge(
            make_building_tables(spark, (202604, 1), (202603, 2)),
            warehouse,
            periods=[202605],
        )
        notices = rows_of(
            warehouse.read(NOTICES), "nro_depto", FINE_COLUMN, "observacion"
        )
        assert [row[:2] for row in notices] == [(1, 59_018), (2, 29_509), (3, 59_018)]
        assert notices[1][2] == CUT_OFF_WARNING


def test_backfill_is_restartable_and_allows_per_period_overwrite(spark, warehouse):
    with pytest.raises(SimulatedFailure):
        run_fee_notice_backfill(
            make_building_tables(spark),
            FaultInjectingWarehouse(warehouse, INVALID_BILLS),
        )
    result = run_fee_notice_backfill(make_building_tables(spark), warehouse)
    assert result.figures == {"notices": 6, "set_aside": 3}

    run_fee_period(make_building_tables(spark, *ALL_PAID), warehouse, charge=False)
    assert rows_of(warehouse.read(NOTICES), PERIOD) == [(202604,)] * 3
    run_fee_notice_backfill(make_building_tables(spark, *ALL_PAID), warehouse)
    assert rows_of(warehouse.read(NOTICES)) == []

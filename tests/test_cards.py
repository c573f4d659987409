"""Tests for points, both levies, the year-end close and the ledger, on synthetic transactions."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cuadre.functions.rules import Tier
from cuadre.plans.cards.ledger import LEDGER, run_ledger_load
from cuadre.plans.cards.levy import LEVY_DETAIL, LEVY_SUMMARY, run_advance_levy
from cuadre.plans.cards.points import (
    POINTS_DETAIL,
    POINTS_SUMMARY,
    PointsRules,
    run_card_points,
)
from cuadre.plans.cards.statements import STATEMENTS, run_card_statements
from cuadre.plans.cards.strict_levy import run_strict_levy, strict_levy_checked_publish
from cuadre.plans.cards.transactions import CARD_TABLES, TRANSACTIONS
from cuadre.plans.cards.year_close import run_card_year_close
from cuadre.plans.runs import CONTROL_TOTALS, SimulatedFailure, FaultInjectingWarehouse
from cuadre.sources.tables import Tables
from tests.support import (
    bands,
    codes,
    count_scans,
    make_tables,
    write_and_reload_tables,
    make_records,
    rows_of,
)

PURCHASE, ADVANCE, SUPER_ADVANCE = 1, 2, 3
CARD, UNKNOWN_CARD = 1, 9
MAY_2024, MAY_2025, MAY_2026 = (datetime(year, 5, 5) for year in (2024, 2025, 2026))
LEVY_BANDS = ((0, 200_000, "2"), (200_000, 900_000, "3"))


def make_pensioner_tables(spark, *transactions, levy_bands=LEVY_BANDS):
    """Build tables for one bonus-eligible customer with one card.

    Each transaction is a (card, timestamp, type, amount) tuple.
    """
    return make_tables(
        spark,
        catalogo=codes("tipo_cliente", "Pensionado")
        + codes("tipo_transaccion_tarjeta", "Compra", "Avance", "Súper Avance")
        + bands("tramo_aporte_sbif", *levy_bands),
        cliente=make_records("nro_cliente numrun cod_tipo_cliente", (1, 100, 1)),
        tarjeta_cliente=make_records("nro_tarjeta numrun", (CARD, 100)),
        transaccion_tarjeta_cliente=make_records(
            "nro_transaccion nro_tarjeta fecha_transaccion cod_tptran_tarjeta monto_transaccion "
            "monto_total_transaccion fecha_carga",
            *((n, *row, row[3], row[1]) for n, row in enumerate(transactions)),
        ),
    )


def test_yearly_total_sets_points_rate_for_every_transaction(spark, warehouse):
    tables = make_pensioner_tables(
        spark,
        (CARD, MAY_2025, PURCHASE, 250_000),
        (CARD, MAY_2025, SUPER_ADVANCE, 550_000),
        (UNKNOWN_CARD, datetime(2025, 7, 1), PURCHASE, 1),
    )
    result = run_card_points(tables, warehouse)
    assert result.figures == {"year": 2025, "detail_rows": 2, "summary_rows": 2}
    assert rows_of(warehouse.read(POINTS_SUMMARY)) == [
        ("052025", 250_000, 1_600, 550_000, 4_000, 0, 0),
        ("072025", 0, 0, 0, 0, 0, 0),
    ]
    run_card_points(
        tables, warehouse, rules=PointsRules(tiers=(Tier(1),), fold_accents=True)
    )
    may_summary = rows_of(warehouse.read(POINTS_SUMMARY))[0]
    assert may_summary == ("052025", 250_000, 500, 0, 0, 550_000, 1_250)


def test_points_rules_reject_inverted_tier():
    with pytest.raises(ValueError, match="inverted"):
        PointsRules(tiers=(Tier(700_000, 500_000, 300),))


def test_first_match_summary_is_dense_and_strict_summary_is_sparse(spark, warehouse):
    tables = make_pensioner_tables(spark, (CARD, MAY_2026, ADVANCE, 150_025))
    assert run_advance_levy(tables, warehouse).published
    assert rows_of(warehouse.read(LEVY_SUMMARY)) == [
        ("052026", "Avance", 150_025, 3_001),
        ("052026", "Súper Avance", 0, 0),
    ]
    assert run_strict_levy(tables, warehouse).published
    summary = rows_of(warehouse.read(LEVY_SUMMARY))
    assert summary == [("052026", "Avance en Efectivo", 150_025, 3_001)]


@pytest.mark.parametrize(
    ("job", "advance", "reason"),
    [
        (
            run_advance_levy,
            (CARD, MAY_2026, ADVANCE, 900_001),
            "1 advances have no band",
        ),
        (run_strict_levy, (CARD, MAY_2026, ADVANCE, 200_000), "several_bands: 1"),
        (run_strict_levy, (UNKNOWN_CARD, MAY_2026, ADVANCE, 1), "no_customer: 1"),
    ],
)
def test_rejected_levy_reports_reason_and_preserves_tables(
    spark, warehouse, job, advance, reason
):
    job(make_pensioner_tables(spark, (CARD, MAY_2026, ADVANCE, 100)), warehouse)
    initial_rows = [
        rows_of(warehouse.read(name)) for name in (LEVY_DETAIL, LEVY_SUMMARY)
    ]
    result = job(make_pensioner_tables(spark, advance), warehouse)
    assert not result.published
    assert reason in result.refusals[0]
    assert [
        rows_of(warehouse.read(name)) for name in (LEVY_DETAIL, LEVY_SUMMARY)
    ] == initial_rows


def test_empty_band_list_is_rejected_even_without_advances(spark, warehouse):
    result = run_advance_levy(make_pensioner_tables(spark, levy_bands=()), warehouse)
    assert result.refusals == ("the list of levy bands is empty",)
    assert not warehouse.has(LEVY_DETAIL)


def test_failed_year_preserves_previous_output_and_empty_year_clears_it(spark):
    tables = make_pensioner_tables(
        spark, (CARD, MAY_2024, ADVANCE, 100), (CARD, MAY_2025, ADVANCE, None)
    )
    yearly_results = strict_levy_checked_publish(spark, tables)
    assert rows_of(
        yearly_results, "levy_year", "published", "stored_rows", "stored_amount"
    ) == [
        (2024, True, 1, 100),
        (2025, False, 1, 100),
        (2026, True, 0, 0),
    ]


def make_two_year_advance_tables(spark, amount):
    return make_pensioner_tables(
        spark, *((CARD, day, ADVANCE, amount) for day in (MAY_2025, MAY_2026))
    )


@pytest.mark.parametrize("from_files", [True, False])
def test_year_close_restart_on_corrected_data_recomputes_all_stages(
    spark, warehouse, tmp_path, from_files
):
    def make_source_tables(amount):
        tables = make_two_year_advance_tables(spark, amount)
        return (
            write_and_reload_tables(tables, tmp_path, *CARD_TABLES)
            if from_files
            else tables
        )

    with pytest.raises(SimulatedFailure):
        run_card_year_close(
            make_source_tables(100_000),
            FaultInjectingWarehouse(warehouse, LEVY_SUMMARY),
        )
    totals = run_card_year_close(make_source_tables(300_000), warehouse).tables[
        CONTROL_TOTALS
    ]
    assert [row[3] for row in rows_of(totals)] == [9_000, 750, 9_000, 750]


def test_failed_year_close_publishes_no_partial_levy_and_resumes(
    spark, warehouse, tmp_path
):
    run_card_year_close(make_two_year_advance_tables(spark, 100_000), warehouse)
    tables = write_and_reload_tables(
        make_two_year_advance_tables(spark, 300_000), tmp_path, *CARD_TABLES
    )
    with pytest.raises(SimulatedFailure):
        run_card_year_close(tables, FaultInjectingWarehouse(warehouse, LEVY_SUMMARY))
    assert rows_of(warehouse.read(LEVY_DETAIL), "aporte_sbif") == [(2_000,)]
    points_files = warehouse.read(POINTS_DETAIL).inputFiles()

    totals = run_card_year_close(Tables(spark, tmp_path), warehouse).tables[
        CONTROL_TOTALS
    ]
    assert warehouse.read(POINTS_DETAIL).inputFiles() == points_files
    assert rows_of(totals) == [
        (LEVY_DETAIL, 2026, 1, 9_000, True),
        (POINTS_DETAIL, 2025, 1, 750, True),
        (LEVY_SUMMARY, 2026, 2, 9_000, True),
        (POINTS_SUMMARY, 2025, 1, 750, True),
    ]


def test_ledger_rejects_transaction_with_null_load_timestamp(spark, warehouse):
    with pytest.raises(ValueError, match="fecha_carga"):
        run_ledger_load(
            make_pensioner_tables(spark, (CARD, None, PURCHASE, 1)), warehouse
        )


def test_ledger_appends_only_new_transactions(spark, warehouse):
    extract = [(CARD, day, PURCHASE, 1) for day in (MAY_2024, MAY_2026, MAY_2025)]
    run_ledger_load(make_pensioner_tables(spark), warehouse)
    run_ledger_load(make_pensioner_tables(spark, *extract[:2]), warehouse)
    initial_files = set(warehouse.read(LEDGER).inputFiles())
    for inserted in (1, 0):
        metrics = run_ledger_load(
            make_pensioner_tables(spark, *extract), warehouse
        ).figures
        assert (metrics["inserted"], metrics["refused"]) == (inserted, 3 - inserted)
    assert rows_of(warehouse.read(LEDGER), "nro_transaccion") == [(0,), (1,), (2,)]
    assert initial_files <= set(warehouse.read(LEDGER).inputFiles())


def test_ledger_rejects_duplicate_key_with_later_load_timestamp(spark, warehouse):
    run_ledger_load(
        make_pensioner_tables(spark, (CARD, MAY_2025, PURCHASE, 1)), warehouse
    )
    metrics = run_ledger_load(
        make_pensioner_tables(spark, (CARD, MAY_2026, PURCHASE, 1)), warehouse
    ).figures
    assert (metrics["refused"], warehouse.read(LEDGER).count()) == (1, 1)


@pytest.mark.parametrize(
    ("column", "layout"),
    [("dia_transaccion", "yyyy-MM-dd"), ("mes_transaccion", "yyyyMM")],
)
def test_source_partitions_for_other_years_are_pruned(
    spark, warehouse, tmp_path, column, layout
):
    days = [
        datetime(2024, 12, 31, 23),
        datetime(2025, 1, 1),
        datetime(2025, 12, 31, 23),
        MAY_2026,
    ]
    source = make_pensioner_tables(
        spark, *((CARD, day, PURCHASE, 100_000) for day in days)
    )
    df = source[TRANSACTIONS].withColumn(
        column, F.date_format("fecha_transaccion", layout)
    )
    df.write.partitionBy(column).parquet(f"{tmp_path}/{TRANSACTIONS}.parquet")
    tables = write_and_reload_tables(source, tmp_path, *CARD_TABLES[1:])
    tables.require(TRANSACTIONS)
    other_year_files = list(tmp_path.glob(f"*/{column}=202[46]*/*.parquet"))
    for file in other_year_files:
        file.write_text("deliberately unreadable")
    assert len(other_year_files) == 2
    assert run_card_points(tables, warehouse).figures["detail_rows"] == 2


@pytest.mark.parametrize("job", [run_card_points, run_advance_levy])
def test_card_job_on_large_tables_scans_source_at_most_twice(
    spark, warehouse, awkward, as_if_large, job
):
    tables, get_scan_count = count_scans(Tables(spark, awkward), TRANSACTIONS)
    job(tables, warehouse)
    assert 1 <= get_scan_count() <= 2


def test_thirty_digit_card_numbers_keep_precision_and_stay_distinct(spark, warehouse):
    tables = make_pensioner_tables(
        spark, (1, MAY_2025, ADVANCE, 100_000), (2, MAY_2025, PURCHASE, 200_000)
    )
    cards = spark.sql("VALUES (1, 100), (2, 100)").toDF("nro_tarjeta", "numrun")
    long_card_number = (F.lit(Decimal(10**30 - 3)) + F.col("nro_tarjeta")).cast(
        "decimal(30,0)"
    )
    dfs = {"tarjeta_cliente": cards, TRANSACTIONS: tables[TRANSACTIONS]}
    tables = tables.replacing(
        **{k: v.withColumn("nro_tarjeta", long_card_number) for k, v in dfs.items()}
    )
    detail = run_card_points(tables, warehouse).tables[POINTS_DETAIL]
    assert rows_of(detail, "nro_tarjeta") == [(10**30 - 2,), (10**30 - 1,)]
    assert rows_of(
        run_card_statements(tables, warehouse, year=2025).tables[STATEMENTS]
    ) == [
        ("9" * 29 + "8", 202505, 100, 1, 100_000, 250, 1, 2_000),
        ("9" * 30, 202505, 100, 1, 200_000, 500, 0, 0),
    ]

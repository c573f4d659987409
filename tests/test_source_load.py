"""Tests for loading extracts into monthly partitions and reading them back as a job source."""

from datetime import datetime

import pytest

from cuadre.plans.buildings.bills import BILLS, PAYMENTS
from cuadre.plans.runs import SimulatedFailure, FaultInjectingWarehouse
from cuadre.plans.source_load import months_report, run_source_load
from cuadre.sources.schemas import MONTH_PARTITION_COLUMNS
from cuadre.sources.tables import Tables, monthly_table_name
from cuadre.sources.warehouse import Warehouse
from tests.support import (
    make_records,
    rows_of,
    write_tables,
)

PERIODS_BY_YEAR = {
    year: range(year * 100 + 1, year * 100 + 13) for year in (2025, 2026)
}


@pytest.fixture(scope="module")
def store(spark, awkward, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("store"))
    run_source_load(Tables(spark, awkward), warehouse)
    return warehouse


def payments(spark, folder, *rows) -> Tables:
    """Write synthetic extracts with one visit and the given (period, amount) payments."""
    visit_records = make_records(
        "ate_id fecha_atencion costo", (1, datetime(2025, 12, 31, 23, 59, 59), 9)
    )
    payment_records = make_records("anno_mes_pcgc monto_cancelado", *rows)
    return Tables(
        spark,
        write_tables(folder, {"atencion": visit_records, PAYMENTS: payment_records}),
    )


def get_payment_months(warehouse) -> list[tuple]:
    return [row[1:] for row in rows_of(months_report(warehouse)) if row[0] == PAYMENTS]


def test_load_preserves_distinct_rows_and_column_types(spark, awkward, store):
    extracts = Tables(spark, awkward)
    loaded_tables = Tables(spark, store.root.path)
    for name in MONTH_PARTITION_COLUMNS:
        assert loaded_tables[name].dtypes == extracts[name].dtypes
        assert rows_of(loaded_tables[name]) == rows_of(extracts[name].distinct())


def test_reload_is_idempotent_and_overwrites_only_affected_months(
    spark, warehouse, tmp_path
):
    initial_rows = [
        (202601, 5),
        (202601, 5),
        (202602, 6),
        (202603, None),
        (202613, 1),
        (7, 2),
    ]
    run_source_load(payments(spark, tmp_path, *initial_rows), warehouse)
    assert rows_of(months_report(warehouse))[0] == ("atencion", 202512, 1, 1, 9)
    months = [(0, 2, 2, 3), (202601, 2, 1, 5), (202602, 1, 1, 6), (202603, 1, 1, 0)]
    assert get_payment_months(warehouse) == months

    files = set(tmp_path.rglob("*.parquet"))
    assert run_source_load(Tables(spark, tmp_path), warehouse).figures == {
        "months": 0,
        "rows": 0,
    }
    assert set(tmp_path.rglob("*.parquet")) == files

    corrected_tables = payments(
        spark, tmp_path, (202601, 8), (202603, 4), *initial_rows[-2:]
    )
    run_source_load(corrected_tables, warehouse, months=[202601, 202602])
    assert get_payment_months(warehouse) == [months[0], (202601, 1, 1, 8), months[3]]
    assert run_source_load(corrected_tables, warehouse).figures == {
        "months": 1,
        "rows": 1,
    }
    assert get_payment_months(warehouse)[-1] == (202603, 1, 1, 4)
    assert Tables(spark, warehouse.root.path)[BILLS].isEmpty()


def test_failed_load_publishes_nothing_and_can_be_retried(spark, warehouse, tmp_path):
    tables = payments(spark, tmp_path, (202601, 5))
    with pytest.raises(SimulatedFailure):
        run_source_load(
            tables, FaultInjectingWarehouse(warehouse, monthly_table_name(PAYMENTS))
        )
    assert warehouse.tables() == []
    assert run_source_load(tables, warehouse).figures == {"months": 2, "rows": 2}

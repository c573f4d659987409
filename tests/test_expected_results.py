"""Check that every query with a reference SQL file exactly matches that SQL's result in DuckDB.

A single query on small tables leaves most cores idle, so the selected cases run concurrently.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

import cuadre.plans
from cuadre.cli import find_commands
from tests.support import LARGE_DATA_CONF, assert_matches_sql

SQL_FILES = {
    file.stem: file
    for file in sorted(Path(cuadre.plans.__file__).parent.rglob("*.sql"))
}
QUERIES = find_commands()["query"]

# Sort keys for each report, ascending with nulls last.
REPORT_ORDER = {
    "advance_levy_report": ["line_no"],
    "card_points_detail": ["fecha_transaccion", "numrun", "nro_transaccion"],
    "community_service_report": ["line_no"],
    "employee_logins": ["id_emp"],
    "late_payment_fines": ["fecha_venc_pago", "pac_nombre"],
    "levy_history_report": ["line_no"],
    "schedule_tail_report": ["line_no"],
    "strict_levy_detail": ["fecha_transaccion", "numrun"],
    "unpaid_fee_fines": ["id_edif", "nro_depto"],
    "unpaid_fee_notices": ["nombre_edif", "nro_depto"],
}
# Matches joins without a join key, Python UDFs and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoop|EvalPython|InPandas|Window .*\n.*Sort .*\n.*SinglePartition"
)
# DataFrames written by the current test case.
WRITTEN: ContextVar[list] = ContextVar("written")


def check(spark, name: str, folder: Path) -> None:
    """Assert that the query matches its reference SQL and sort order, and that its plans scale."""
    WRITTEN.set([])
    result = QUERIES[name](spark, folder)
    for df in [*WRITTEN.get(), result]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not UNSCALABLE_PLAN_PATTERN.search(plan), plan
    assert_matches_sql(result, SQL_FILES[name].read_text("utf-8"), folder)
    if sort_columns := REPORT_ORDER.get(name):
        keys = [
            [(row[key] is None, row[key]) for key in sort_columns]
            for row in result.collect()
        ]
        assert len(keys) > 1
        assert keys == sorted(keys)


@pytest.fixture(scope="module")
def checks(request, spark, samples, awkward):
    """Yield a future per selected test case. Edge-case tables use the large-data query plans."""
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        large_data_session.conf.set(key, value)
    setups = {
        "sample": (spark, samples / "sf0.001"),
        "awkward": (large_data_session, awkward),
    }
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args):
        WRITTEN.get().append(writer._df)
        original_write(writer, *args)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        futures = {}
        for test in request.session.items:
            if test.module is request.module:
                name, tables = (
                    test.callspec.params["name"],
                    test.callspec.params["tables"],
                )
                session, folder = setups[tables]
                futures[name, tables] = pool.submit(check, session, name, folder)
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", SQL_FILES)
def test_query_matches_reference_sql(checks, name, tables):
    checks[name, tables].result()

"""Tests that SQL views return the published tables regardless of when a job fails."""

import json
import subprocess
import sys
from pathlib import Path
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

import cuadre
from cuadre.cli import main
from cuadre.plans.runs import (
    AFTER_RELEASE,
    BEFORE_RELEASE,
    SimulatedFailure,
    FaultInjectingWarehouse,
)
from cuadre.sources.views import get_registered_databases
from cuadre.sources.warehouse import Warehouse, restore_databases
from tests.support import local_path, rows_of, unreadable

SUBPROCESS_SCRIPT = """
import sys
from cuadre.session import build_session

settings = {"spark.master": "local[1]", "spark.ui.enabled": "false"}
spark = build_session({**settings, "spark.sql.warehouse.dir": sys.argv[1]})
print([row.id for row in spark.sql(sys.argv[2]).collect()])
"""


@pytest.fixture
def database(warehouse) -> str:
    name = f"books_{uuid4().hex}"
    warehouse.keep_views_in(name)
    return name


def publish_tables(warehouse, row_count: int) -> None:
    """Overwrite an unpartitioned and a partitioned table with `row_count` rows each."""
    with warehouse.release() as release:
        release.replace("a", warehouse.spark.range(row_count))
        release.replace("b", warehouse.spark.range(row_count), by=F.col("id") % 2)


def counts(session, database: str) -> tuple:
    subqueries = ", ".join(
        f"(SELECT count(*) FROM {database}.{table})" for table in "ab"
    )
    return tuple(session.sql(f"SELECT {subqueries}").first())


@pytest.mark.parametrize(
    ("moment", "shown"), [("b", 3), (BEFORE_RELEASE, 3), (AFTER_RELEASE, 7)]
)
def test_views_return_only_published_rows_after_failure(
    spark, warehouse, database, moment, shown
):
    publish_tables(warehouse, 3)
    assert counts(spark, database) == (3, 3)
    with pytest.raises(SimulatedFailure):
        publish_tables(FaultInjectingWarehouse(warehouse, moment), 7)
    assert (
        counts(spark, database)
        == counts(spark.newSession(), database)
        == (shown, shown)
    )
    assert warehouse.read("a").count() == shown


@pytest.mark.parametrize(("moment", "shown"), [(BEFORE_RELEASE, 0), (AFTER_RELEASE, 7)])
def test_views_return_only_published_rows_after_failed_first_run(
    spark, warehouse, database, moment, shown
):
    with pytest.raises(SimulatedFailure):
        publish_tables(FaultInjectingWarehouse(warehouse, moment), 7)
    assert counts(spark.newSession(), database) == (shown, shown)


def test_views_skip_replaced_files_and_support_empty_tables(spark, warehouse, database):
    publish_tables(warehouse, 5)
    old_files = [
        local_path(file)
        for table in "ab"
        for file in warehouse.read(table).inputFiles()
    ]
    publish_tables(warehouse, 2)
    union_df = spark.sql(
        f"SELECT * FROM {database}.a UNION ALL SELECT * FROM {database}.b"
    )
    with unreadable(old_files):
        assert rows_of(union_df) == [(0,), (0,), (1,), (1,)]
    publish_tables(warehouse, 0)
    assert counts(spark, database) == (0, 0)


def test_view_with_stale_schema_fails_until_reregistered(spark, warehouse, database):
    publish_tables(warehouse, 3)
    with pytest.raises(SimulatedFailure), FaultInjectingWarehouse(
        warehouse, AFTER_RELEASE
    ).release() as release:
        release.replace("a", spark.sql("SELECT 'x' AS id"))
    with pytest.raises(Py4JJavaError, match="columns of a have changed"):
        spark.table(f"{database}.a").collect()
    warehouse.register_views(database)
    assert rows_of(spark.table(f"{database}.a")) == [("x",)]


def test_printed_ddl_runs_standalone_and_reflects_later_releases(
    spark, tmp_path, capsys
):
    warehouse = Warehouse(spark, tmp_path / "the bank's books")
    publish_tables(warehouse, 3)
    assert main(["views", "printed", "--output", warehouse.root.path]) == 0
    new_session = spark.newSession()
    for statement in capsys.readouterr().out.split(";\n")[:-1]:
        new_session.sql(statement)
    publish_tables(warehouse, 4)
    assert counts(new_session, "printed") == (4, 4)


def test_separate_process_queries_views_without_metastore(spark, warehouse, database):
    publish_tables(warehouse, 3)
    with pytest.raises(SimulatedFailure):
        publish_tables(FaultInjectingWarehouse(warehouse, AFTER_RELEASE), 5)
    arguments = [
        spark.conf.get("spark.sql.warehouse.dir"),
        f"SELECT id FROM {database}.b",
    ]
    result = subprocess.run(
        [sys.executable, "-c", SUBPROCESS_SCRIPT, *arguments],
        cwd=Path(cuadre.__file__).parents[1],
        capture_output=True,
        check=True,
        timeout=300,
    )
    assert sorted(json.loads(result.stdout.splitlines()[-1])) == [0, 1, 2, 3, 4]


def test_database_is_registered_with_latest_non_temporary_path(spark, tmp_path):
    for root in (tmp_path / "old", tmp_path / "new", None):
        Warehouse(spark, root).keep_views_in("moved")
    assert local_path(get_registered_databases(spark)["moved"]) == tmp_path / "new"


@pytest.mark.parametrize("column", ["part", "Version"])
def test_view_filter_columns_are_reserved(spark, warehouse, column):
    with pytest.raises(
        ValueError, match="cannot have a column"
    ), warehouse.release() as release:
        release.replace("a", spark.range(1).toDF(column))


def test_new_session_repairs_view_after_interrupted_schema_change(spark, warehouse):
    with warehouse.release() as release:
        release.replace("changing", spark.range(2))
        release.replace("steady", spark.range(1))
    warehouse.keep_views_in("reshaped")
    with pytest.raises(SimulatedFailure), FaultInjectingWarehouse(
        warehouse, AFTER_RELEASE
    ).release() as release:
        release.replace("changing", spark.range(1).selectExpr("'new' AS name"))
    new_session = spark.newSession()
    restore_databases(new_session)
    assert rows_of(new_session.table("reshaped.changing")) == [("new",)]
    new_session.sql("DROP VIEW reshaped.steady")
    assert warehouse.mend_views("reshaped") == ["steady"]
    assert rows_of(new_session.table("reshaped.steady")) == [(0,)]

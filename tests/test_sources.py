"""Tests for schema validation, delimited files, scratch tables and atomic publishing."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from cuadre.plans.cards.transactions import get_transactions_for_years
from cuadre.plans.maintenance import run_compaction
from cuadre.plans.runs import SimulatedFailure, FaultInjectingWarehouse
from cuadre.sources import warehouse as warehouse_module
from cuadre.sources.catalog import get_code_list
from cuadre.sources.delimited import read_delimited, write_delimited
from cuadre.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from cuadre.sources.tables import MAX_SMALL_CATALOG_ROWS, SchemaError, Tables
from cuadre.sources.warehouse import ConcurrentReleaseError, Warehouse
from tests.support import codes, make_tables, make_records, rows_of


def ids(df) -> list[int]:
    return [row[0] for row in rows_of(df, "id")]


def test_undeclared_columns_are_ignored_and_narrow_integers_widened(spark):
    cards_df = spark.sql("SELECT 'x' AS extra, 2 AS NUMRUN, 1L AS nro_tarjeta")
    result_df = Tables(spark, tarjeta_cliente=cards_df)["tarjeta_cliente"]
    assert result_df.dtypes == [("nro_tarjeta", "bigint"), ("numrun", "bigint")]


@pytest.mark.parametrize(
    "columns", ["1L AS nro_tarjeta", "1L AS nro_tarjeta, '2' AS numrun"]
)
def test_schema_error_reports_missing_or_mistyped_column(spark, tmp_path, columns):
    spark.sql(f"SELECT {columns}").write.parquet(
        str(tmp_path / "tarjeta_cliente.parquet")
    )
    with pytest.raises(SchemaError, match="tarjeta_cliente .*column numrun"):
        Tables(spark, tmp_path).require("tarjeta_cliente")


def test_year_filter_and_projection_are_pushed_down(spark, awkward, capsys):
    get_transactions_for_years(Tables(spark, awkward), 2025).select(
        "nro_tarjeta"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "LessThan(fecha_transaccion,2026-01-01" in plan
    assert (
        "ReadSchema: struct<nro_tarjeta:bigint,fecha_transaccion:timestamp_ntz>" in plan
    )


@pytest.mark.parametrize("rows", [MAX_SMALL_CATALOG_ROWS, MAX_SMALL_CATALOG_ROWS + 1])
def test_code_lists_are_broadcast_only_from_a_small_catalog(
    spark, as_if_large, capsys, rows
):
    tables = make_tables(spark, catalogo=codes("unidad", *["x"] * rows))
    joined_df = spark.range(20_000).join(get_code_list(tables, "unidad", "id"), "id")
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == (
        rows == MAX_SMALL_CATALOG_ROWS
    )
    assert joined_df.count() == rows


def test_delimited_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic strings that exercise quoting and escaping edge cases.
    texts = [
        " a ",
        "\t",
        '"',
        '""',
        'a";"b',
        "\\",
        '\\"',
        "x\ny",
        "x\r\ny",
        "\r",
        "#",
        "ñ𝒜",
        None,
    ]
    timestamps = [datetime(2026, 9, 6, 0, 30), datetime(2026, 1, 1, 1, 2, 3, 456_789)]
    rows = [(n, timestamps[n % 2], text) for n, text in enumerate(texts)]
    requests = make_records("id_solicitud fecha_solicitud run_ingresado", *rows)
    source_df = make_tables(spark, solicitud=requests)["solicitud"]
    write_delimited(source_df, tmp_path / "files")
    assert rows_of(read_delimited(spark, tmp_path / "files", "solicitud")) == rows_of(
        source_df
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_read_delimited_accepts_lf_and_crlf_line_endings(spark, tmp_path, ending):
    (tmp_path / "cards.csv").write_text("nro_tarjeta;numrun\n1;2\n3;\n", newline=ending)
    assert rows_of(read_delimited(spark, tmp_path, "tarjeta_cliente")) == [
        (1, 2),
        (3, None),
    ]


@pytest.mark.parametrize(
    "text", ["numrun;nro_tarjeta\n1;2\n", "nro_tarjeta;numrun\n1;two\n"]
)
def test_read_delimited_fails_on_wrong_header_or_malformed_record(
    spark, tmp_path, text
):
    (tmp_path / "cards.csv").write_text(text)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_delimited(spark, tmp_path, "tarjeta_cliente").collect()


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        file = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
        assert file.is_relative_to(urlparse(spark.sparkContext.getCheckpointDir()).path)
        assert file.exists()
    assert not file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_warns_if_cluster_checkpoint_dir_may_be_local(spark, monkeypatch):
    get_checkpoint_folder(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.warns(UserWarning, match="every machine must mount"):
        get_checkpoint_folder(spark)


def test_release_publishes_tables_atomically(spark, warehouse):
    reader = Warehouse(spark, warehouse.root.path)
    with warehouse.release() as release:
        release.replace("a", spark.range(2))
        assert not reader.has("a")
        release.replace("b", spark.range(0))
    assert (ids(reader.read("a")), ids(reader.read("b"))) == ([0, 1], [])


def test_failed_rejected_and_killed_runs_leave_published_data_unchanged(
    spark, warehouse
):
    with warehouse.release() as release:
        release.replace("a", spark.range(1))

    with pytest.raises(ZeroDivisionError), warehouse.release() as release:
        release.replace("a", spark.range(2))
        raise ZeroDivisionError
    assert warehouse.unused_folders("a") == []

    with warehouse.release() as release:
        rejected_df = release.replace("a", spark.range(3))
        release.refuse("does not reconcile")
    with pytest.raises(SimulatedFailure), FaultInjectingWarehouse(
        warehouse, "b"
    ).release() as release:
        release.replace("a", spark.range(4))
        release.replace("b", spark.range(4))

    assert (ids(warehouse.read("a")), ids(rejected_df)) == ([0], [0, 1, 2])
    assert len(warehouse.unused_folders("a")) == 2


def test_partitions_can_be_overwritten_or_cleared_independently(spark, warehouse):
    partition_expr = F.floor(F.col("id") / 10)
    with warehouse.release() as release:
        original_df = release.replace_partitions(
            "a", spark.range(0, 40, 5), partition_expr
        )
    with warehouse.release() as release:
        release.replace_partition("a", spark.range(0), 0)
        release.replace_partitions(
            "a", spark.range(11, 12), partition_expr, clearing=[2]
        )
        release.append("a", spark.range(39, 40), partition=3)
    assert ids(warehouse.read("a")) == [11, 30, 35, 39]
    assert ids(warehouse.read("a", [1, 7])) == [11]
    assert ids(original_df) == list(range(0, 40, 5))


def test_compaction_rewrites_fragmented_partitions_and_preserves_rows(spark, warehouse):
    with warehouse.release() as release:
        for i in range(5):
            release.append("a", spark.range(i, i + 1), partition=i % 2)
    assert run_compaction(warehouse, table="a", max_appends=2).figures == {
        "partitions": 1
    }
    assert warehouse.partitions("a") == {"0": 1, "1": 2}
    assert (ids(warehouse.read("a", [0])), ids(warehouse.read("a", [1]))) == (
        [0, 2, 4],
        [1, 3],
    )


def test_appends_trigger_tiered_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "FOLDERS_PER_MERGE", 2)
    folder_counts = []
    for i in range(7):
        with warehouse.release() as release:
            df = spark.range(2 * i, 2 * i + 2)
            assert ids(release.append("a", df)) == ids(df)
            release.append_partitions("b", df, F.col("id") % 2)
        folder_counts.append(
            {*warehouse.partitions("a").values(), *warehouse.partitions("b").values()}
        )
    assert folder_counts == [{1}, {1}, {2}, {1}, {2}, {2}, {3}]
    assert ids(warehouse.read("a")) == list(range(14))
    assert ids(warehouse.read("b", [1])) == list(range(1, 14, 2))


def test_partitioned_write_creates_one_file_per_small_partition(
    spark, warehouse, as_if_large
):
    with warehouse.release() as release:
        written_df = release.replace_partitions(
            "a", spark.range(0, 900, 1, 16), F.col("id") % 9
        )
    assert len(written_df.inputFiles()) == 9


def test_views_expose_only_published_rows_across_sessions(spark, warehouse):
    new_session = spark.newSession()
    warehouse.keep_views_in("shown")
    with Warehouse(spark, warehouse.root.path).release() as release:
        release.replace_partitions("a", spark.range(4), F.col("id") % 2)
        release.replace_partitions("nothing", spark.range(0), F.col("id"))
    with warehouse.release() as release:
        release.replace("a", spark.range(9))
        release.refuse("does not reconcile")
    assert rows_of(new_session.sql("SELECT * FROM shown.a")) == [(0,), (1,), (2,), (3,)]
    assert ids(new_session.sql("SELECT * FROM shown.nothing")) == []

    with warehouse.release() as release:
        release.replace_partition("a", spark.range(7, 8), 1)
    Warehouse(new_session, warehouse.root.path).register_views()
    assert ids(new_session.table("shown.a")) == ids(new_session.table("a")) == [0, 2, 7]


def test_append_rejects_schema_mismatch(spark, warehouse):
    with pytest.raises(ValueError, match="was offered"), warehouse.release() as release:
        release.append("a", spark.range(1))
        release.append("a", spark.range(1).toDF("other"))


def test_second_concurrent_release_fails_to_commit(spark, warehouse):
    with pytest.raises(ConcurrentReleaseError), warehouse.release() as slow_release:
        slow_release.mark("winner", "slow")
        with Warehouse(spark, warehouse.root.path).release() as fast_release:
            fast_release.mark("winner", "fast")
    assert warehouse.mark("winner") == "fast"

"""Shared test helpers for building small tables and comparing results with reference SQL."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote, urlparse
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from cuadre.sources.schemas import TABLES
from cuadre.sources.tables import Tables

Rows = Sequence[Mapping[str, object]]

# Disable broadcast joins and partition coalescing so small tables get the plans of large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


def make_arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with a source table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(TABLES[name].schema))


def make_tables(spark: SparkSession, **rows: Rows) -> Tables:
    """Create in-memory source tables from the given rows."""
    dfs = {
        name: spark.createDataFrame(
            make_arrow_table(name, table_rows), TABLES[name].schema
        )
        for name, table_rows in rows.items()
    }
    return Tables(spark, **dfs)


def make_records(columns: str, *rows: Sequence[object]) -> list[dict]:
    """Convert row tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def codes(list_name: str, *names: str | None) -> list[dict]:
    """Build catalog rows for a code list, numbered from 1."""
    return make_records(
        "tabla codigo nombre", *((list_name, *row) for row in enumerate(names, 1))
    )


def bands(list_name: str, *rows: tuple[int, int, str]) -> list[dict]:
    """Build catalog rows for a list of rate bands, numbered from 1."""
    return make_records(
        "tabla codigo desde hasta porcentaje",
        *(
            (list_name, n, low, high, Decimal(rate))
            for n, (low, high, rate) in enumerate(rows, 1)
        ),
    )


def write_tables(folder: Path, rows: Mapping[str, Rows]) -> Path:
    """Write all source tables as Parquet files. Tables missing from `rows` are written empty."""
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def write_and_reload_tables(tables: Tables, folder: Path, *names: str) -> Tables:
    """Write the named tables to a folder, overwriting existing files, and reload from it."""
    folder.mkdir(exist_ok=True)
    for name in names:
        pq.write_table(tables[name].toArrow(), folder / f"{name}.parquet")
    return Tables(tables.spark, folder)


def count_scans(tables: Tables, name: str) -> tuple[Tables, Callable[[], float]]:
    """Return instrumented tables and a function giving rows read / row count for `name`."""
    rows_read = tables.spark.sparkContext.accumulator(0)
    row_count = tables[name].count()
    track_read = F.udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()
    return (
        tables.replacing(**{name: tables[name].where(track_read())}),
        lambda: rows_read.value / row_count,
    )


def local_path(uri: str) -> Path:
    """Convert a Spark file URI to a local path."""
    return Path(unquote(urlparse(uri).path))


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files by zero-filling them, preserving their size and timestamps."""
    originals = {file: (file.read_bytes(), file.stat()) for file in files}

    def overwrite_files(transform: Callable[[bytes], bytes]) -> None:
        for file, (data, stat) in originals.items():
            file.write_bytes(transform(data))
            os.utime(file, ns=(stat.st_atime_ns, stat.st_mtime_ns))

    assert originals
    overwrite_files(lambda data: bytes(len(data)))
    yield
    overwrite_files(bytes)


@contextmanager
def spark_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the ids of Spark jobs started in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def count_shuffle_write_rows(spark: SparkSession, job_ids: Iterable[int]) -> int:
    """Return the total number of shuffle records written by the given jobs."""
    sc = spark.sparkContext
    stages = {
        stage
        for job in job_ids
        for stage in sc.statusTracker().getJobInfo(job).stageIds
    }
    last_attempts = map(sc._jsc.sc().statusStore().lastStageAttempt, stages)
    return sum(stage.shuffleWriteRecords() for stage in last_attempts)


def max_task_shuffle_read_rows(spark: SparkSession, job_ids: Iterable[int]) -> int:
    """Return the maximum number of shuffle records read by a single task in the given jobs."""
    sc = spark.sparkContext
    stages = {
        stage
        for job in job_ids
        for stage in sc.statusTracker().getJobInfo(job).stageIds
    }
    task_lists = (
        sc._jsc.sc().statusStore().taskList(stage, 0, 10_000) for stage in stages
    )
    metrics = (
        tasks.apply(n).taskMetrics()
        for tasks in task_lists
        for n in range(tasks.size())
    )
    return max(
        opt.get().shuffleReadMetrics().recordsRead()
        for opt in metrics
        if opt.isDefined()
    )


def run_sql(sql: str, folder: Path) -> pa.Table:
    """Run DuckDB SQL over the source tables in a folder."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
        return conn.sql(sql).to_arrow_table()


def fetch_sorted_sql_rows(sql: str, folder: Path) -> list[tuple]:
    """Run DuckDB SQL and return the sorted rows."""
    return _sorted_rows(run_sql(sql, folder))


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows, optionally selecting columns, sorted with nulls last."""
    return _sorted_rows((frame.select(*columns) if columns else frame).toArrow())


def assert_matches_sql(frame: DataFrame, sql: str, folder: Path) -> None:
    """Assert that the schema and rows match the SQL result, with a small tolerance for doubles."""
    expected = run_sql(sql, folder)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert frame.schema.simpleString() == schema.simpleString(), (frame.dtypes, schema)
    actual_rows = rows_of(frame)
    expected_rows = _sorted_rows(expected)
    for actual, wanted in zip(actual_rows, expected_rows):
        assert actual == wanted or all(map(_is_close, actual, wanted)), (actual, wanted)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _is_close(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted

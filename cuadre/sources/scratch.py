"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

Nothing is kept on an executor's own disk or memory, so losing one costs only its running tasks.
"""

import atexit
import shutil
import tempfile
import warnings
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cuadre.sources.folders import Folder, OwnedFolder

_scope: ContextVar[OwnedFolder | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    is_local = sc.master.partition("[")[0] == "local"
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _create_local_temp_folder())
    path = sc.getCheckpointDir()
    if path.startswith("file:") and not is_local:
        warnings.warn(
            "spark.checkpoint.dir is a file: path; every machine must mount that folder"
        )
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Return a new folder for intermediate files."""
    return OwnedFolder(_scope.get() or get_checkpoint_folder(spark))


def is_scratch(spark: SparkSession, *paths: str) -> bool:
    """Return whether any of the paths is inside this application's checkpoint folder."""
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return checkpoint_dir is not None and any(
        checkpoint_dir.rpartition("/")[2] in path for path in paths
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the ``with`` block on exit."""
    folder = create_scratch_folder(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(
    df: DataFrame, read_session: SparkSession | None = None, *, large_rows: bool = False
) -> DataFrame:
    """Write a DataFrame to Parquet once and read it back, optionally in another session.

    This truncates the lineage and gives downstream plans accurate size statistics and column
    pruning. Parquet rows are written and read in batches, so set ``large_rows`` to write one file
    per row when each row is megabytes in size.
    """
    spark = read_session or df.sparkSession
    path = create_scratch_folder(spark).path
    writer = df.write.option("maxRecordsPerFile", 1) if large_rows else df.write
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its partitioning and row order."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def literal_frame(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from a few rows, such as run metrics, without needing a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def _create_local_temp_folder() -> str:
    """Create a fallback checkpoint folder for local mode. It is deleted at process exit."""
    folder = tempfile.mkdtemp(prefix="cuadre-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder

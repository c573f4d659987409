"""Read and write bucketed dimension tables so joins on the bucket key need not shuffle them.

Spark stores bucketing metadata only in its catalog. The catalog entry is needed just to write or
open the files, so it is dropped right afterwards. The table is external, so its files are retained.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cuadre.sources.views import quoted, sql_string_literal

_BUCKETS = "buckets"


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write bucketed Parquet to a new folder. Ideally, repartition ``df`` by ``key`` first."""
    with _temporary_table_name(df.sparkSession) as name:
        df.write.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
            name, "parquet", path=path
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read files written by :func:`write_bucketed` in this or an earlier session."""
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({quoted(key)}) SORTED BY ({quoted(key)}) INTO {num_buckets} BUCKETS "
            f"LOCATION {sql_string_literal(path)}"
        )
        return spark.table(name).withMetadata(key, {_BUCKETS: num_buckets})


def get_bucket_count(df: DataFrame, join_keys: Sequence[str]) -> int | None:
    """Return the bucket count if ``df`` was read bucketed by ``join_keys``, otherwise ``None``."""
    fields = [field for field in df.schema if [field.name] == list(join_keys)]
    return fields[0].metadata.get(_BUCKETS) if fields else None


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"cuadre_buckets_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")

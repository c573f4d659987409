"""The warehouse storage layout, shared by the warehouse reader and plain SQL queries.

::

    <root>/_releases/0000000007.json
    <root>/<table>/<schema hash>/version=v<unique name>/part=p<partition>/*.parquet

Spark discovers ``version`` and ``part`` as partition columns, so filters on them prune whole
folders. The letter prefix on each value prevents Spark from inferring a numeric or date type.
"""

import hashlib
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RELEASES = "_releases"
VERSION, PART = "version", "part"
VERSION_PREFIX = f"{VERSION}=v"
PART_PREFIX = f"{PART}=p"


def release_file_name(release_number: int) -> str:
    """Return a release's file name, zero-padded so that names sort in numeric order."""
    return f"{release_number:010d}.json"


def schema_folder(schema: StructType) -> str:
    """Return the name of the folder that holds all versions of a table with this schema."""
    return hashlib.sha256(schema.simpleString().encode()).hexdigest()[:12]


def partition_folder(partition: str) -> str:
    """Return a partition's folder name, rejecting names that would need escaping in a path."""
    if not re.fullmatch(r"[\w.-]*", partition, re.ASCII):
        raise ValueError(f"{partition!r} cannot name a partition")
    return PART_PREFIX + partition


def partition_value(partition: Column) -> Column:
    """Convert a partition name to its ``part`` column value."""
    return F.concat_ws("", F.lit("p"), partition)


def partition_name() -> Column:
    """Extract a row's partition name from the ``part`` column."""
    return F.substr(PART, F.lit(2))

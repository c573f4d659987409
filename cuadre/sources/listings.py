"""Point-in-time snapshots of a table's file listing.

Spark lists a folder again each time it is opened. A job that read from one listing and marked
another as processed would miss any files that arrived in between. Incremental jobs therefore list
once and read exactly those files.
"""

import hashlib
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableLocation:
    """The ``paths`` of a Parquet table, with an optional ``base`` path for partition discovery."""

    spark: SparkSession
    paths: Sequence[str]
    base: str | None = None

    def read(self) -> DataFrame:
        """Read the files currently at this location."""
        options = {"basePath": self.base} if self.base else {}
        return self.spark.read.options(**options).parquet(*self.paths)


@dataclass(frozen=True)
class FileListing:
    """A snapshot of a table's file paths, keyed by :func:`file_fingerprint`."""

    location: TableLocation
    files: Mapping[int, str]

    @classmethod
    def of(cls, location: TableLocation) -> Self:
        """List a table's current files without opening them."""
        files_df = location.spark.read.load(
            [*location.paths], "binaryFile", recursiveFileLookup=True
        )
        return cls(
            location, dict(files_df.select(file_fingerprint(), "path").collect())
        )

    @property
    def fingerprint(self) -> str:
        """A hash that changes with any file's path, size or modification time."""
        return hashlib.sha256(repr(sorted(self.files)).encode()).hexdigest()[:32]

    def read(self, fingerprints: Iterable[int] | None = None) -> DataFrame:
        """Read exactly the listed files, or the subset with the given ``fingerprints``."""
        paths = sorted(
            self.files[key]
            for key in (self.files if fingerprints is None else fingerprints)
        )
        escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
        return TableLocation(
            self.location.spark, escaped_paths, self.location.base
        ).read()


def file_fingerprint() -> Column:
    """Hash the path, size and modification time of a row's source file."""
    metadata_fields = ("file_path", "file_size", "file_modification_time")
    return F.xxhash64(*(f"_metadata.{field}" for field in metadata_fields))

"""Read and write semicolon-delimited UTF-8 CSV files with a header, preserving text losslessly.

Quoting follows RFC 4180, lines may end in LF or CRLF, and an empty field is null. Fields may
contain line breaks, so files are not splittable: supply large tables as multiple files.
"""

from pyspark.sql import DataFrame, SparkSession

from cuadre.sources.schemas import TABLES

_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def read_delimited(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read CSV files with a source table's schema, failing on a bad header or malformed record."""
    reader = spark.read.schema(TABLES[table].schema).options(**_CSV_OPTIONS)
    return reader.csv(str(path), multiLine=True, enforceSchema=False, mode="FAILFAST")


def write_delimited(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder as one CSV file per partition, preserving row order."""
    df.write.options(**_CSV_OPTIONS).csv(str(path), lineSep="\n")

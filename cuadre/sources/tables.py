"""Access to the source tables, each validated against its declared schema."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import cached_property
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    LongType,
    StructField,
    StructType,
)

from cuadre.functions.dates import in_date_range
from cuadre.sources.folders import Folder
from cuadre.sources.layout import partition_name
from cuadre.sources.listings import FileListing, TableLocation
from cuadre.sources.schemas import (
    MONTH_PARTITION_COLUMNS,
    PERIOD,
    TABLES,
    WIDE_DECIMAL_TYPES,
)
from cuadre.sources.scratch import literal_frame
from cuadre.sources.warehouse import Release, Warehouse

# The catalog has about a hundred rows. Up to this limit, it is collected once and broadcast.
MAX_SMALL_CATALOG_ROWS = 10_000

_EXTRACTS_MARKER = "extracts"


class SchemaError(ValueError):
    """Raised when a source table is missing a declared column or has a mismatched column type."""


class Tables:
    """The source tables, accessed by name, as in ``tables["cliente"]``.

    A table is read from ``<folder>/<name>.parquet`` (a file or a folder) unless a DataFrame is
    supplied for it. DataFrames can come from any other source, such as a catalog or JDBC.

    The folder may also be a *store*: a warehouse that holds some tables partitioned by month and
    records the location of the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | PathLike | None = None,
        **dataframes: DataFrame,
    ) -> None:
        self.spark = spark
        self._folder = folder
        self._given = set(dataframes)
        self._stored = dict(dataframes)
        self._listings: dict[str, FileListing] = {}
        self._frames = {
            name: conform_to_schema(df, name) for name, df in dataframes.items()
        }

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Tables:
        """Open the tables in a folder, or return ``source`` if it is already a ``Tables``."""
        return source if isinstance(source, cls) else cls(spark, source)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = conform_to_schema(self._as_stored(name), name)
        return self._frames[name]

    def require(self, *names: str) -> None:
        """Open and validate tables up front, so that a long run fails fast."""
        # Opening a table is dominated by file listing I/O, so open them concurrently.
        with ThreadPoolExecutor() as pool:
            list(pool.map(self.__getitem__, names))

    def of_years(
        self, name: str, date_col: str, first_year: int, last_year: int | None = None
    ) -> DataFrame:
        """Return the rows whose ``date_col`` falls in one year or an inclusive range of years.

        Spark cannot skip Parquet files using a TIMESTAMP_NTZ predicate. To avoid reading other
        years, a table can store the date of ``fecha_X`` as ``dia_X`` or its YYYYMM as ``mes_X``,
        ideally as partition columns.
        """
        start = date(first_year, 1, 1)
        end = date((last_year or first_year) + 1, 1, 1)
        day_col = date_col.replace("fecha", "dia", 1)
        month_col = _month_column(date_col)
        df = self._as_stored(name)
        available_cols = {column.lower() for column in df.columns}
        if day_col in available_cols:
            df = df.filter(in_date_range(day_col, start, end))
        if month_col in available_cols:
            df = df.filter(F.col(month_col).between(start.year * 100, end.year * 100))
        return conform_to_schema(df, name).filter(in_date_range(date_col, start, end))

    def of_periods(self, name: str, predicate: Callable[[Column], Column]) -> DataFrame:
        """Return the bills or payments whose period matches ``predicate``.

        In a store, other month partitions are pruned and all invalid periods count as period 0.
        """
        df = self._as_stored(name)
        month_col = _month_column(PERIOD)
        if month_col in df.columns:
            df = df.filter(predicate(F.col(month_col)))
        return conform_to_schema(df, name).filter(predicate(F.col(PERIOD)))

    def pin(self, *names: str) -> None:
        """Snapshot the tables' file listings, so that reads and fingerprints use the same files.

        Call this before reading the tables. Files that arrive later require another ``Tables``.
        """
        with ThreadPoolExecutor() as pool:
            list(pool.map(self.listing, names))

    def listing(self, name: str) -> FileListing | None:
        """Return a table's pinned file listing, or ``None`` if it was supplied as a DataFrame."""
        if name in self._given:
            return None
        if name not in self._listings:
            listing = FileListing.of(self._locate(name))
            self._stored[name] = self._with_month(name, listing.read())
            self._frames[name] = conform_to_schema(self._stored[name], name)
            self._listings[name] = listing
        return self._listings[name]

    def fingerprint(self, *names: str) -> str | None:
        """Return a combined fingerprint of the tables' pinned file listings.

        Return ``None`` if any table was supplied as a DataFrame, whose changes cannot be detected.
        """
        if self._given.intersection(names):
            return None
        self.pin(*names)
        return " ".join(self._listings[name].fingerprint for name in names)

    @cached_property
    def store(self) -> Warehouse | None:
        """The warehouse in the source folder, or ``None`` if the folder is not a store."""
        warehouse = (
            None if self._folder is None else Warehouse(self.spark, self._folder)
        )
        return warehouse if warehouse and warehouse.mark(_EXTRACTS_MARKER) else None

    def note_as_extracts(self, release: Release) -> None:
        """Mark a warehouse as a store that reads its remaining tables from this extracts folder."""
        folder = self._extracts()
        release.mark(
            _EXTRACTS_MARKER, {"folder": folder and Folder(self.spark, folder).uri}
        )

    @cached_property
    def small_catalog(self) -> DataFrame | None:
        """An in-memory copy of the ``catalogo`` table, or ``None`` if it exceeds the row limit."""
        rows = self["catalogo"].take(MAX_SMALL_CATALOG_ROWS + 1)
        if len(rows) > MAX_SMALL_CATALOG_ROWS:
            return None
        return literal_frame(self.spark, rows, TABLES["catalogo"].schema)

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables overridden."""
        new_tables = Tables(self.spark, self._folder, **overrides)
        new_tables._given |= self._given
        new_tables._stored = self._stored | new_tables._stored
        new_tables._frames = self._frames | new_tables._frames
        new_tables._listings = dict(self._listings)
        if "catalogo" not in overrides and "small_catalog" in vars(self):
            new_tables.small_catalog = self.small_catalog
        return new_tables

    def as_loaded_before(self, name: str, cutoff_date: date) -> Tables:
        """Return a copy with table ``name`` filtered to rows loaded before ``cutoff_date``."""
        filtered_df = self._as_stored(name).filter(
            F.col("fecha_carga") < F.lit(cutoff_date)
        )
        return self.replacing(**{name: filtered_df})

    def _as_stored(self, name: str) -> DataFrame:
        if name not in self._stored:
            self._stored[name] = self._with_month(name, self._locate(name).read())
        return self._stored[name]

    def _is_monthly(self, name: str) -> bool:
        return self.store is not None and self.store.has(monthly_table_name(name))

    def _with_month(self, name: str, df: DataFrame) -> DataFrame:
        if not self._is_monthly(name):
            return df
        return df.withColumn(
            _month_column(MONTH_PARTITION_COLUMNS[name]),
            partition_name().try_cast("int"),
        )

    def _locate(self, name: str) -> TableLocation:
        if self._is_monthly(name):
            base_path, partition_paths = self.store.locate(monthly_table_name(name))
            return TableLocation(self.spark, partition_paths, base_path)
        if self._extracts() is None:
            raise KeyError(f"neither a frame nor a folder was given for table {name}")
        location = Folder(self.spark, f"{self._extracts()}/{name}.parquet")
        return TableLocation(
            self.spark, [location.path], location.path if location.is_folder() else None
        )

    def _extracts(self) -> str | PathLike | None:
        return (
            self.store.mark(_EXTRACTS_MARKER)["folder"] if self.store else self._folder
        )


Source = str | PathLike | Tables


def monthly_table_name(name: str) -> str:
    """Return a source table's name in a store, prefixed to avoid collisions with job tables."""
    return f"source_{name}"


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name``, raising if any is missing or mistyped."""
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    target_schema = StructType()
    for field in TABLES[name].schema:
        if field.name not in source_types:
            raise SchemaError(f"table {name} lacks column {field.name}")
        target_type = _resolve_read_type(source_types[field.name], field)
        if target_type is None:
            raise SchemaError(
                f"table {name} has column {field.name} as {source_types[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
        target_schema.add(field.name, target_type)
    return df.to(target_schema)


def _month_column(source_col: str) -> str:
    """Return ``mes_X`` for the date column ``fecha_X`` or the period column ``anno_mes_X``."""
    return source_col.replace("fecha", "mes", 1).removeprefix("anno_")


def _resolve_read_type(
    source_type: DataType, declared_field: StructField
) -> DataType | None:
    declared_type = declared_field.dataType
    wide_type = WIDE_DECIMAL_TYPES.get(declared_field.name)
    # Spark infers the narrowest integer type that fits for numeric partition columns.
    if source_type == declared_type or (
        declared_type == LongType() and isinstance(source_type, IntegralType)
    ):
        return declared_type
    is_integral_decimal = (
        isinstance(source_type, DecimalType) and source_type.scale == 0
    )
    return (
        wide_type
        if wide_type
        and is_integral_decimal
        and source_type.precision <= wide_type.precision
        else None
    )

"""Read code lists and band lists from the shared ``catalogo`` reference table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.sources.tables import Tables


def get_catalog_rows(tables: Tables, list_name: str) -> DataFrame:
    """Return the catalog rows for the given list."""
    catalog = (
        tables["catalogo"] if tables.small_catalog is None else tables.small_catalog
    )
    return catalog.filter(F.col("tabla") == list_name)


def get_code_list(
    tables: Tables, list_name: str, code_col: str, name_col: str = "nombre"
) -> DataFrame:
    """Return a code list as a lookup table with columns ``code_col`` and ``name_col`` (nullable).

    Codes have low cardinality in fact tables, so a shuffle join would be skewed. The list is
    broadcast whenever the catalog's row count is known to be small, regardless of the session's
    broadcast threshold.
    """
    codes = (
        get_catalog_rows(tables, list_name)
        .select("codigo", "nombre")
        .toDF(code_col, name_col)
    )
    return codes if tables.small_catalog is None else F.broadcast(codes)


def get_band_list(tables: Tables, list_name: str) -> DataFrame:
    """Return a band list: ``codigo``, inclusive bounds ``desde`` and ``hasta``, ``porcentaje``."""
    return get_catalog_rows(tables, list_name).select(
        "codigo", "desde", "hasta", "porcentaje"
    )

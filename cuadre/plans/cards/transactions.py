"""Shared helpers for reading card transactions and joining them to their types and cardholders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.functions.periods import period_of
from cuadre.functions.rules import name_contains
from cuadre.operators.joins import lookup_once, merge_rows_by_key
from cuadre.sources.catalog import get_code_list
from cuadre.sources.schemas import TRANSACTION_KEY
from cuadre.sources.tables import Tables

TRANSACTIONS = "transaccion_tarjeta_cliente"
CARD_TABLES = (TRANSACTIONS, "tarjeta_cliente", "cliente", "catalogo")
# Sort order for transaction-level reports.
DETAIL_ORDER = ("fecha_transaccion", "numrun", "nro_transaccion", "nro_tarjeta")

# Keywords in the transaction type name that identify cash advances and purchases.
ADVANCE_KEYWORD = "AVANCE"
PURCHASE_KEYWORD = "COMPRA"


def get_transactions_for_years(
    tables: Tables, year: int, last_year: int | None = None
) -> DataFrame:
    """Return the transactions dated in a single year or a range of years."""
    return tables.of_years(TRANSACTIONS, "fecha_transaccion", year, last_year)


def drop_undated(transactions: DataFrame) -> DataFrame:
    """Drop transactions with a null date."""
    return transactions.filter(F.col("fecha_transaccion").isNotNull())


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Deduplicate transactions, returning one row per transaction key."""
    return merge_rows_by_key(transactions, TRANSACTION_KEY)


def transaction_month() -> Column:
    """Return the period of the transaction date, aliased as ``year_month``."""
    return period_of("fecha_transaccion").alias("year_month")


def transaction_types(tables: Tables) -> DataFrame:
    """Return the catalog types: code, ``tipo_transaccion``, ``is_advance`` and ``is_purchase``."""
    types = get_code_list(
        tables, "tipo_transaccion_tarjeta", "cod_tptran_tarjeta", "tipo_transaccion"
    )
    return types.withColumns(
        {
            "is_advance": name_contains("tipo_transaccion", ADVANCE_KEYWORD),
            "is_purchase": name_contains("tipo_transaccion", PURCHASE_KEYWORD),
        }
    )


def advance_types(tables: Tables) -> DataFrame:
    """Return the cash advance transaction types."""
    return transaction_types(tables).filter("is_advance")


def filter_by_types(transactions: DataFrame, types: DataFrame) -> DataFrame:
    """Filter transactions by type. The semi join adds no columns, keeping later shuffles small."""
    return transactions.join(types, "cod_tptran_tarjeta", "semi")


def all_advances(tables: Tables) -> DataFrame:
    """Return all cash advance rows in the source, including duplicates."""
    return filter_by_types(tables[TRANSACTIONS], advance_types(tables))


def with_type(transactions: DataFrame, tables: Tables) -> DataFrame:
    """Left-join transactions to their types and flag matched rows in ``type_listed``."""
    joined = transactions.join(transaction_types(tables), "cod_tptran_tarjeta", "left")
    return joined.withColumn("type_listed", F.col("is_advance").isNotNull())


def with_holder(
    transactions: DataFrame, holders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate transactions and join them to their cardholders."""
    return lookup_once(transactions, holders, ["nro_tarjeta"], TRANSACTION_KEY, how)


def customer_transactions(
    transactions: DataFrame, types: DataFrame, holders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return deduplicated transactions of the given types, with type and cardholder columns."""
    joined = with_holder(filter_by_types(transactions, types), holders, how)
    return joined.join(types, "cod_tptran_tarjeta")

"""Repair corrupted accented characters, matching code lists by code and person names by value."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.rules import first_match
from cuadre.functions.text import REPLACEMENT_CHARACTER
from cuadre.operators.changes import changed_cells, update_by_key
from cuadre.operators.joins import lookup
from cuadre.plans.runs import RunResult, report
from cuadre.sources.catalog import get_code_list
from cuadre.sources.schemas import PERSON_NAMES
from cuadre.sources.scratch import materialize
from cuadre.sources.tables import Source, Tables
from cuadre.sources.warehouse import Output, Warehouse

TEXT_CHANGES = "text_changes"

# Corrections for these code lists are stored in the catalog under the prefixed list name.
CATALOG_LISTS_TO_REPAIR = ("especialidad", "cargo", "unidad")
CORRECTION_PREFIX = "correccion_"

NameCorrections = Mapping[str, Mapping[str, str]]


def build_tilde_corrections(words: Sequence[str]) -> dict[str, str]:
    """Map corrupted to correct spellings for words whose ñ became a replacement character."""
    return {word.replace("ñ", REPLACEMENT_CHARACTER): word for word in words}


# Corrections for the known corrupted values in each ``persona`` column.
NAME_CORRECTIONS: NameCorrections = MappingProxyType(
    {
        "apaterno": build_tilde_corrections(["Muñoz", "Peña", "Ormeño", "Guiñez"]),
        "amaterno": build_tilde_corrections(["Acuña", "Ormeño", "Muñoz", "Peña"]),
        "snombre": build_tilde_corrections(["Ormeño"]),
    }
)


def get_catalog_corrections(catalog: DataFrame) -> DataFrame:
    """Return the corrected ``nombre`` values, keyed by ``tabla`` and ``codigo``."""
    list_names = [CORRECTION_PREFIX + name for name in CATALOG_LISTS_TO_REPAIR]
    corrections = catalog.filter(F.col("tabla").isin(list_names))
    target_list = F.substr("tabla", F.lit(len(CORRECTION_PREFIX) + 1))
    return corrections.select(target_list.alias("tabla"), "codigo", "nombre")


def apply_catalog_corrections(catalog: DataFrame) -> DataFrame:
    """Apply name corrections to the catalog, ignoring those for unknown codes."""
    return update_by_key(catalog, get_catalog_corrections(catalog), ["tabla", "codigo"])


def get_corrected_code_list(
    tables: Tables, list_name: str, code_column: str
) -> DataFrame:
    """Return a code list with corrected names, whether or not the repair job has run."""
    repaired_tables = tables.replacing(
        catalogo=apply_catalog_corrections(tables["catalogo"])
    )
    return get_code_list(repaired_tables, list_name, code_column)


def build_correction_columns(corrections: NameCorrections) -> dict[str, Column]:
    """Build an expression per column that replaces only exact matches of corrupted values."""
    return {
        name: first_match(
            ((F.col(name) == old, new) for old, new in mapping.items()), F.col(name)
        )
        for name, mapping in corrections.items()
    }


def text_changes(tables: Tables, corrections: NameCorrections) -> DataFrame:
    """Return a change log with one row per repaired cell, including its old and new values."""
    catalog = tables["catalogo"]
    updates = get_catalog_corrections(catalog).withColumnRenamed("nombre", "ordered")
    entries = catalog.join(updates, ["tabla", "codigo"])
    people = tables["persona"].withColumn("register", F.lit("persona"))
    changes = changed_cells(entries, ["tabla", "codigo"], {"nombre": F.col("ordered")})
    if corrections:
        changes = changes.union(
            changed_cells(
                people, ["register", "numrun"], build_correction_columns(corrections)
            )
        )
    return changes.withColumnsRenamed({"tabla": "table_name", "codigo": "row_key"})


def run_text_repair(
    tables: Tables,
    warehouse: Warehouse,
    *,
    corrections: NameCorrections = NAME_CORRECTIONS,
) -> RunResult:
    """Atomically publish the repaired ``catalogo`` and ``persona`` tables and the change log."""
    outputs = {
        "catalogo": apply_catalog_corrections(tables["catalogo"]),
        "persona": tables["persona"].withColumns(build_correction_columns(corrections)),
        TEXT_CHANGES: text_changes(tables, corrections),
    }
    with warehouse.release() as release:
        written = {name: release.replace(name, df) for name, df in outputs.items()}
    return report(
        "text repair", release, written, changed_cells=release.rows(TEXT_CHANGES)
    )


def clinic_text_repair(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    corrections: NameCorrections = NAME_CORRECTIONS,
) -> DataFrame:
    """Run :func:`run_text_repair` and return its change log."""
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    result = run_text_repair(tables, warehouse, corrections=corrections)
    return result.tables[TEXT_CHANGES]


def damaged_text_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest the most frequent matching valid name for each corrupted name.

    To avoid pairwise comparisons, each valid name is masked with the corruption patterns seen in
    names of the same shape, which turns the search into an equi-join.
    """
    value = F.col("value")
    name_counts = materialize(
        Tables.open(spark, source)["persona"]
        .select(F.explode(F.array(*PERSON_NAMES)).alias("value"))
        .filter(F.octet_length(value) > F.length(value))
        .groupBy(value)
        .agg(F.count("*").alias("occurrences"))
        .withColumn(
            "shape", F.regexp_replace(value, r"\P{ASCII}", REPLACEMENT_CHARACTER)
        )
    )
    corrupted_names = name_counts.filter(value.contains(REPLACEMENT_CHARACTER))
    valid_names = name_counts.filter(~value.contains(REPLACEMENT_CHARACTER))
    mask = F.regexp_replace(value, f"[^{REPLACEMENT_CHARACTER}]", "-").alias("mask")
    masked_chars = F.zip_with(
        F.split(value, ""),
        F.split("mask", ""),
        lambda char, marker: F.when(marker == REPLACEMENT_CHARACTER, marker).otherwise(
            char
        ),
    )
    suggestions = (
        lookup(
            valid_names,
            corrupted_names.select("shape", mask).distinct(),
            ["shape"],
            ["value"],
        )
        .groupBy(F.array_join(masked_chars, "").alias("damaged_value"))
        .agg(
            F.count("*").alias("candidates"),
            F.min_by(value, F.struct(-F.col("occurrences"), value)).alias("suggestion"),
            F.max("occurrences").alias("support"),
        )
    )
    return (
        corrupted_names.select(value.alias("damaged_value"), "occurrences")
        .join(suggestions, "damaged_value", "left")
        .fillna(0, ["candidates", "support"])
    )

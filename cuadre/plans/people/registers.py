"""Standardize RUNs and names across the customer, employee and person registers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.identifiers import run_by_length, run_grouped, run_padded
from cuadre.functions.text import (
    compact_name,
    empty_as_null,
    match_key,
    trimmed_parts_name,
    upper_name,
)
from cuadre.operators.joins import lookup
from cuadre.sources.schemas import CUSTOMER_NAMES, EMPLOYEE_NAMES, PERSON_NAMES
from cuadre.sources.scratch import materialize
from cuadre.sources.tables import Source, Tables

NAME_PARTS = ("first", "middle", "paternal", "maternal")
FIELDS = ("check", *NAME_PARTS)

# Source columns per register: the RUN, its check digit and the four name parts.
REGISTERS = {
    "cliente": ("numrun", "dvrun", *CUSTOMER_NAMES),
    "empleado": ("numrun_emp", "dvrun_emp", *EMPLOYEE_NAMES),
    "persona": ("numrun", "dv_run", *PERSON_NAMES),
}


def union_registers(tables: Tables) -> DataFrame:
    """Union the three registers into a common schema, tagging each row with its ``register``."""
    register_dfs = (
        tables[register]
        .select(F.lit(register), *columns)
        .toDF("register", "numrun", *FIELDS)
        for register, columns in REGISTERS.items()
    )
    return reduce(DataFrame.unionByName, register_dfs)


def standardize_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return each RUN in the formats used by the loan, clinic and building jobs."""
    return union_registers(Tables.open(spark, source)).select(
        "register",
        "numrun",
        run_by_length("numrun", "check").alias("run_by_length"),
        run_padded("numrun", "check").alias("run_padded"),
        run_grouped("numrun", "check").alias("run_grouped"),
    )


def standardize_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each full name in the formats used by the loan, clinic and building jobs."""
    return union_registers(Tables.open(spark, source)).select(
        "register",
        "numrun",
        upper_name(*NAME_PARTS).alias("name_upper"),
        trimmed_parts_name(*NAME_PARTS).alias("name_trim_parts"),
        compact_name(*NAME_PARTS).alias("name_compact"),
    )


def normalize_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each paternal surname spelling with its match keys and the counts for its full key."""
    spellings = materialize(
        union_registers(Tables.open(spark, source))
        .filter(F.trim("paternal") != "")
        .groupBy(F.col("paternal").alias("spelling"))
        .agg(F.count("*").alias("occurrences"))
        .select(
            "spelling",
            match_key("spelling", "short").alias("short_key"),
            match_key("spelling", "full").alias("full_key"),
            "occurrences",
        )
    )
    key_counts = spellings.groupBy("full_key").agg(
        F.count("*").alias("key_spellings"),
        F.sum("occurrences").alias("key_occurrences"),
    )
    joined = lookup(spellings, key_counts, ["full_key"], ["spelling"])
    return joined.select(*spellings.columns, "key_spellings", "key_occurrences")


def register_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find fields that differ across registers for a RUN, ignoring case, spaces and accents."""
    register_aggs = [
        F.first(F.when(F.col("register") == register, F.struct(*FIELDS)), True).alias(
            register
        )
        for register in REGISTERS
    ]
    comparison_structs = [
        F.struct(
            F.lit(field).alias("field_name"),
            *(F.col(register)[field].alias(f"in_{register}") for register in REGISTERS),
        )
        for field in FIELDS
    ]
    match_keys = [empty_as_null(match_key(f"in_{register}")) for register in REGISTERS]
    return (
        union_registers(Tables.open(spark, source))
        .groupBy("numrun")
        .agg(F.count("*").alias("entries"), *register_aggs)
        .filter(F.col("entries") > 1)
        .select("numrun", F.inline(F.array(*comparison_structs)))
        .filter(F.least(*match_keys) != F.greatest(*match_keys))
    )

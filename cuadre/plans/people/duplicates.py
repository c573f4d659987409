"""Detect people registered multiple times under different RUNs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.text import empty_as_null, match_key
from cuadre.operators.components import connected_components
from cuadre.operators.joins import lookup
from cuadre.sources.schemas import PERSON_NAMES
from cuadre.sources.scratch import materialize
from cuadre.sources.tables import Source, Tables


def find_near_duplicate_links(people: DataFrame) -> DataFrame:
    """Link people who match on at least four of five fields: birth date and the four name parts.

    Each blocking key omits one field, and missing values never match. Records in a block are linked
    to its lowest RUN rather than pairwise, so the number of links grows linearly.
    """
    fields = ["fecha_nacimiento", *PERSON_NAMES]
    normalized = people.select(
        "numrun",
        F.col("fecha_nacimiento").cast("string"),
        *(empty_as_null(match_key(name)).alias(name) for name in PERSON_NAMES),
    )
    block_key = ["left_out", *(f"kept_{i}" for i in range(len(fields) - 1))]
    key_structs = []
    for omitted_index, omitted in enumerate(fields):
        values = [
            F.lit(omitted_index),
            *(F.col(name) for name in fields if name != omitted),
        ]
        key_structs.append(
            F.struct(*(value.alias(name) for value, name in zip(values, block_key)))
        )
    keyed = normalized.select("numrun", F.inline(F.array(*key_structs))).dropna()
    blocks = (
        keyed.groupBy(*block_key)
        .agg(F.min("numrun").alias("lowest"), F.count("*").alias("people"))
        .filter(F.col("people") > 1)
    )
    return lookup(keyed, materialize(blocks), block_key, ["numrun"]).select(
        "numrun", "lowest"
    )


def duplicate_person_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's near-duplicate cluster ID (its lowest RUN) and cluster size."""
    people = Tables.open(spark, source)["persona"]
    components = connected_components(find_near_duplicate_links(people)).toDF(
        "numrun", "cluster_id"
    )
    sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    members = people.join(components, "numrun", "left").select(
        "numrun", F.coalesce("cluster_id", "numrun").alias("cluster_id")
    )
    joined = lookup(members, sizes, ["cluster_id"], ["numrun"], "left").fillna(
        {"cluster_size": 1}
    )
    return joined.select("numrun", "cluster_id", "cluster_size")

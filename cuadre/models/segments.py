"""Segment card customers by transaction frequency, mean amount and share of cash advances."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.models.fitting import feature_vector
from cuadre.plans.cards.holders import card_holders
from cuadre.plans.cards.transactions import (
    TRANSACTIONS,
    customer_transactions,
    transaction_types,
)
from cuadre.sources.scratch import materialize
from cuadre.sources.tables import Source, Tables

FEATURES = ("log_count", "log_mean_amount", "advance_share")


def build_customer_features(tables: Tables) -> DataFrame:
    """Compute each customer's log10 spend count, log10 mean spend amount and share of advances."""
    spend_transactions = tables[TRANSACTIONS].filter(F.col("monto_transaccion") > 0)
    return (
        customer_transactions(
            spend_transactions, transaction_types(tables), card_holders(tables)
        )
        .groupBy("numrun")
        .agg(
            F.log10(F.count("*")).alias("log_count"),
            F.log10(F.avg("monto_transaccion")).alias("log_mean_amount"),
            F.avg(F.col("is_advance").cast("int")).alias("advance_share"),
        )
    )


def card_customer_segments(
    spark: SparkSession, source: Source, *, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's features and segment, using k-means on the standardised features."""
    customer_features = materialize(build_customer_features(Tables.open(spark, source)))
    stddevs = customer_features.agg(*map(F.stddev_pop, FEATURES)).first()
    if not any(stddevs):
        return customer_features.withColumn("segment", F.lit(0))
    scaled_features = [
        F.col(name) / (stddev or 1) for name, stddev in zip(FEATURES, stddevs)
    ]
    assembled = customer_features.select("*", feature_vector(scaled_features))
    k_means = KMeans(
        k=segments, seed=seed, maxIter=60, tol=0.02, predictionCol="segment"
    )
    return k_means.fit(assembled).transform(assembled).drop("features")

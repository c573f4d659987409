"""Build a SparkSession tuned for these jobs. The jobs also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from cuadre.sources.warehouse import restore_databases

SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # The jobs run many short queries. These two settings let them share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; the master and cluster size come from ``spark-submit``.

    Databases persisted by earlier sessions are restored so published tables can be read by name.
    """
    options = {**SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName("cuadre").config(map=options).getOrCreate()
    restore_databases(spark)
    return spark

"""A cache of small profiling results for source data, such as hot keys, shared between jobs.

Each result is stored in the shared checkpoint folder, keyed by a fingerprint of its input files and
query plan. A profile may only be used to choose an execution plan and must never affect the output.
"""

import hashlib
from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame

from cuadre.sources.folders import Folder
from cuadre.sources.scratch import is_scratch, get_checkpoint_folder


def get_or_compute_profile(
    df: DataFrame, profile_name: str, compute: Callable[[], str]
) -> str:
    """Return the cached profile for the same files and plan, or call ``compute`` on a miss."""
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    if not files or is_scratch(spark, *files):
        return compute()
    canonical_plan = df._jdf.queryExecution().optimizedPlan().canonicalized().toString()
    fingerprint = repr((files, estimate_source_bytes(df), canonical_plan, profile_name))
    cache_key = hashlib.sha256(fingerprint.encode()).hexdigest()
    # Prefer the configured root, since Spark gives each application its own checkpoint subfolder.
    cache_root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or get_checkpoint_folder(spark).path
    )
    cache_folder = Folder(spark, cache_root) / "profiles"
    if cache_folder.contains(cache_key):
        return cache_folder.read_text(cache_key)
    profile = compute()
    with suppress(FileExistsError):
        cache_folder.create_text(cache_key, profile)
    return profile


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's total input size from plan statistics, without reading any rows."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))

"""Maintenance jobs for published tables."""

from cuadre.plans.runs import RunResult, report
from cuadre.sources.warehouse import Warehouse


def run_compaction(
    warehouse: Warehouse, *, table: str, max_appends: int = 1
) -> RunResult:
    """Compact each partition with more than ``max_appends`` directories into a single directory.

    Appends already compact incrementally; this is for fully loaded tables. The data is unchanged.
    """
    fragmented = [
        name
        for name, count in warehouse.partitions(table).items()
        if count > max_appends
    ]
    with warehouse.release() as release:
        for partition in fragmented:
            df = warehouse.read(table, [partition]).hint("rebalance")
            release.replace_partition(table, df, partition)
    return report(
        "compaction",
        release,
        {table: warehouse.read(table)},
        partitions=len(fragmented),
    )

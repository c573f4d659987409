"""Ingest reward and deferral requests from delimited text files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.plans.loans.deferral_rules import DEFERRAL_REQUEST, LOAN
from cuadre.plans.loans.loyalty import REWARD_REQUEST
from cuadre.plans.runs import RunResult, report
from cuadre.sources.delimited import read_delimited
from cuadre.sources.ledgers import append_new_ids
from cuadre.sources.scratch import materialize
from cuadre.sources.warehouse import Warehouse

REQUESTS = "solicitud"
QUARANTINE = "requests_set_aside"
# Key of the result table that lists every input request with its status.
RECEIPT = "receipt"


def classify_requests(records: DataFrame) -> DataFrame:
    """Deduplicate requests, adding a ``deliveries`` count and ``status`` (loaded or set_aside)."""
    is_valid_reward = (F.col("tipo") == REWARD_REQUEST) & F.col(
        "run_ingresado"
    ).isNotNull()
    is_valid_deferral = F.col("tipo") == DEFERRAL_REQUEST
    for required_col in ("nro_cliente", LOAN, "cuotas_postergar"):
        is_valid_deferral &= F.col(required_col).isNotNull()
    return (
        records.groupBy(*records.columns)
        .agg(F.count("*").alias("deliveries"))
        .withColumn(
            "status",
            F.when(is_valid_reward | is_valid_deferral, "loaded").otherwise(
                "set_aside"
            ),
        )
    )


def run_request_load(warehouse: Warehouse, *, delivery: str) -> RunResult:
    """Load complete requests from ``delivery`` and quarantine the rest. Reloading is idempotent.

    Only the partitions for the incoming IDs are scanned, and stored requests are not shuffled.
    """
    records = read_delimited(warehouse.spark, delivery, REQUESTS)
    classified = materialize(classify_requests(records))
    written = {}
    with warehouse.release() as release:
        for table, status in [(REQUESTS, "loaded"), (QUARANTINE, "set_aside")]:
            incoming = classified.filter(F.col("status") == status).select(
                records.columns
            )
            written[table] = append_new_ids(release, table, incoming, "id_solicitud")
    return report(
        "request load",
        release,
        {**written, RECEIPT: classified},
        loaded=release.rows(REQUESTS),
        set_aside=release.rows(QUARANTINE),
    )

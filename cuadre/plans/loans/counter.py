"""Process reward and deferral requests from the loan counter, individually or in a batch.

Each call publishes its changes atomically. Retries are idempotent: a request ID that was already
processed changes nothing and returns its original response.
"""

from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.defaults import RUN_DATE
from cuadre.functions.rules import first_match
from cuadre.plans.loans.deferral import APPLIED
from cuadre.plans.loans.deferral_book import QUARANTINE, book_requests
from cuadre.plans.loans.deferral_rules import DEFERRAL_REQUEST, DeferralRules
from cuadre.plans.loans.loyalty import (
    REWARD_REQUEST,
    REWARD_REQUESTS,
    LoyaltyRules,
    grant_rewards,
)
from cuadre.plans.published import tails_report
from cuadre.plans.runs import RunResult, logger, report
from cuadre.sources.schemas import TABLES
from cuadre.sources.scratch import literal_frame, materialize
from cuadre.sources.tables import Source, Tables
from cuadre.sources.warehouse import Output, Warehouse, key_block, collect_partitions

# Result table names for the responses and for a deferred loan's final instalments.
ANSWERS = "answers"
SCHEDULE_TAIL = "schedule_tail"

# Teller-facing error codes for three of the rejection reasons.
UNKNOWN_PRODUCT_CODE = -20001
MORTGAGE_COUNT_CODE = -20002
OTHER_COUNT_CODE = -20003
MORTGAGE = "HIPOTECARIO"

_RESPONSE_COLUMN_TYPES = {
    "nro_cliente": "bigint",
    "amount": "bigint",
    "last_number": "bigint",
    "last_due": "date",
}


@dataclass(frozen=True)
class Request:
    """A single request as entered. Field names match the columns of the ``solicitud`` table."""

    id_solicitud: int
    tipo: str
    run_ingresado: str | None = None
    nro_cliente: int | None = None
    nro_solic_credito: int | None = None
    cuotas_postergar: int | None = None


def run_loan_counter(
    tables: Tables,
    warehouse: Warehouse,
    *,
    request: Request | None = None,
    run_date: date = RUN_DATE,
    loyalty_rules: LoyaltyRules = LoyaltyRules(),
    deferral_rules: DeferralRules = DeferralRules(),
) -> RunResult:
    """Process ``request`` if given, otherwise all requests in ``solicitud`` in ID order.

    Rejected requests are logged without changing rewards or schedules or blocking other requests.
    If an explicitly passed ``request`` is rejected, the run is reported as rejected with its reason.
    """
    requests = (
        tables["solicitud"]
        if request is None
        else _request_to_dataframe(tables.spark, request)
    )
    with warehouse.release() as release:
        if request is None or request.tipo == REWARD_REQUEST:
            grant_rewards(requests, release, tables, run_date, loyalty_rules)
        if request is None or request.tipo == DEFERRAL_REQUEST:
            book_requests(requests, release, tables, run_date, deferral_rules)
    responses = materialize(_answers(requests, warehouse))
    request_count, rejected_count = responses.agg(
        F.count("*"), F.count_if("refused")
    ).first()
    if request is None or not rejected_count:
        return report(
            "loan counter",
            release,
            {ANSWERS: responses},
            requests=request_count,
            refused=rejected_count,
        )
    response = responses.first()
    code_suffix = f" ({response.error_code})" if response.error_code else ""
    reason = (
        f"request {request.id_solicitud} is refused: {response.outcome}{code_suffix}"
    )
    logger.warning(reason)
    return RunResult(
        "loan counter", {"requests": 1, "refused": 1}, {ANSWERS: responses}, (reason,)
    )


def run_reward_request(
    tables: Tables,
    warehouse: Warehouse,
    *,
    request: int,
    typed_run: str,
    run_date: date = RUN_DATE,
    rules: LoyaltyRules = LoyaltyRules(),
) -> RunResult:
    """Add the reward of the customer with a RUN such as "12.345.678-5", or say why not."""
    reward_request = Request(request, REWARD_REQUEST, run_ingresado=typed_run)
    return run_loan_counter(
        tables,
        warehouse,
        request=reward_request,
        run_date=run_date,
        loyalty_rules=rules,
    )


def run_deferral_request(
    tables: Tables,
    warehouse: Warehouse,
    *,
    request: int,
    customer: int,
    loan: int,
    instalments: int,
    run_date: date = RUN_DATE,
    rules: DeferralRules = DeferralRules(),
) -> RunResult:
    """Defer instalments of one loan and return its new schedule tail, or the rejection reason."""
    deferral_request = Request(
        request, DEFERRAL_REQUEST, None, customer, loan, instalments
    )
    result = run_loan_counter(
        tables,
        warehouse,
        request=deferral_request,
        run_date=run_date,
        deferral_rules=rules,
    )
    if not result.published:
        return result
    tail = tails_report(warehouse, loans=[loan]).drop("line_no")
    return replace(result, tables={**result.tables, SCHEDULE_TAIL: tail})


def loan_counter_run(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Process all requests with :func:`run_loan_counter` and return their responses."""
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    return run_loan_counter(tables, warehouse, run_date=run_date).tables[ANSWERS]


def _request_to_dataframe(spark: SparkSession, request: Request) -> DataFrame:
    schema = TABLES["solicitud"].schema
    return literal_frame(spark, [list(map(asdict(request).get, schema.names))], schema)


def _answers(requests: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Look up each request's stored result or rejection reason in the log tables."""
    result_ddl = ", ".join(
        f"{name} {dtype}" for name, dtype in _RESPONSE_COLUMN_TYPES.items()
    )
    schema = f"id_solicitud bigint, outcome string, tipo_credito string, {result_ddl}"
    request_log = literal_frame(warehouse.spark, [], schema)
    partitions = collect_partitions(requests, key_block("id_solicitud"))
    for log_table in filter(warehouse.has, (REWARD_REQUESTS, APPLIED, QUARANTINE)):
        entries = warehouse.read(log_table, partitions).withColumnRenamed(
            "monto_pesos_todosuma", "amount"
        )
        request_log = request_log.unionByName(entries, allowMissingColumns=True)

    outcome = F.coalesce("outcome", F.lit("unknown_type"))
    is_rejected = ~outcome.isin("inserted", "accepted")
    error_code_rules = [
        (outcome == "unknown_product", UNKNOWN_PRODUCT_CODE),
        (
            (outcome == "bad_count") & (F.col("tipo_credito") == MORTGAGE),
            MORTGAGE_COUNT_CODE,
        ),
        (outcome == "bad_count", OTHER_COUNT_CODE),
    ]
    distinct_requests = requests.select("id_solicitud", "tipo").distinct()
    return distinct_requests.join(request_log, "id_solicitud", "left").select(
        *distinct_requests.columns,
        outcome.alias("outcome"),
        is_rejected.alias("refused"),
        first_match(error_code_rules).alias("error_code"),
        *(
            F.when(~is_rejected, F.col(name)).alias(name)
            for name in _RESPONSE_COLUMN_TYPES
        ),
    )

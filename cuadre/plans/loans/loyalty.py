"""Loyalty rewards based on the loans granted to each customer in the previous year."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.defaults import RUN_DATE
from cuadre.functions.dates import in_year
from cuadre.functions.identifiers import parse_raw_run, run_by_length
from cuadre.functions.money import truncated_blocks
from cuadre.functions.rules import (
    Tier,
    first_match,
    name_contains,
    validate_tiers,
    tier_value,
)
from cuadre.functions.text import truncate_text, upper_name
from cuadre.operators.joins import aggregate_lookup, lookup, lookup_once
from cuadre.plans.loans.deferral_rules import LOAN, LOANS
from cuadre.plans.runs import RunResult, report
from cuadre.sources.catalog import get_code_list
from cuadre.sources.ledgers import read_existing_keys
from cuadre.sources.schemas import CUSTOMER_NAMES
from cuadre.sources.scratch import materialize
from cuadre.sources.tables import Source, Tables
from cuadre.sources.warehouse import (
    Output,
    Release,
    Warehouse,
    key_block,
    collect_partitions,
)

REWARDS = "cliente_todosuma"
REWARD_REQUESTS = "reward_requests"
REWARD_REQUESTS_SCHEMA = (
    "id_solicitud bigint, outcome string, nro_cliente bigint, monto_pesos_todosuma bigint, "
    "run_ingresado string"
)

# The ``tipo`` value for reward requests, and the column widths for customer name and type.
REWARD_REQUEST = "PREMIO"
NAME_WIDTH = 50
TYPE_WIDTH = 30


@dataclass(frozen=True)
class LoyaltyRules:
    """Loyalty programme configuration.

    Each full ``block`` borrowed earns ``base_rate`` pesos. Customers whose upper-cased type name
    contains ``bonus_word`` also earn a flat bonus per block, set by the tier of their loan total.
    """

    block: int = 100_000
    base_rate: int = 1200
    bonus_word: str = "INDEPEND"
    tiers: tuple[Tier, ...] = (
        Tier(None, 1_000_000, 100),
        Tier(1_000_001, 3_000_000, 300),
        Tier(3_000_001, None, 550),
    )

    def __post_init__(self) -> None:
        validate_tiers(self.tiers, open_below=True)


def reward_partition() -> Column:
    """Return the reward table's partition expression, based on customer ID."""
    return key_block("nro_cliente")


def get_rewarded_customers(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Return the IDs of ``customers`` already in the reward table; may include other stored IDs."""
    return read_existing_keys(
        warehouse, REWARDS, customers, ["nro_cliente"], reward_partition()
    )


def get_customers_with_type(tables: Tables) -> DataFrame:
    """Return customers whose type is in the catalog, with the type name as ``tipo_cliente``."""
    customer_types = get_code_list(
        tables, "tipo_cliente", "cod_tipo_cliente", "tipo_cliente"
    )
    return tables["cliente"].join(customer_types, "cod_tipo_cliente")


def with_reward(
    customers: DataFrame, loans: DataFrame, year: int, rules: LoyaltyRules
) -> DataFrame:
    """Add each customer's total ``borrowed`` in ``year`` (possibly zero) and its ``reward``."""
    granted_loans = loans.filter(in_year("fecha_otorga_cred", year))
    borrowed = F.col("borrowed")
    earns_bonus = name_contains("tipo_cliente", rules.bonus_word)
    rate = rules.base_rate + F.when(
        earns_bonus, tier_value(borrowed, rules.tiers)
    ).otherwise(0)
    totals = aggregate_lookup(
        customers, granted_loans, ["nro_cliente"], borrowed=F.sum("monto_solicitado")
    )
    return totals.withColumn("reward", truncated_blocks(borrowed, rules.block) * rate)


def build_reward_rows(tables: Tables, year: int, rules: LoyaltyRules) -> DataFrame:
    """Build a reward table row for each customer whose type is in the catalog."""
    tables.require("cliente", "credito_cliente", "catalogo")
    return with_reward(
        get_customers_with_type(tables), tables["credito_cliente"], year, rules
    ).select(
        "nro_cliente",
        run_by_length("numrun", "dvrun").alias("run_cliente"),
        truncate_text(upper_name(*CUSTOMER_NAMES), NAME_WIDTH).alias("nombre_cliente"),
        truncate_text("tipo_cliente", TYPE_WIDTH).alias("tipo_cliente"),
        F.col("borrowed").alias("monto_solic_creditos"),
        F.col("reward").alias("monto_pesos_todosuma"),
    )


def resolve_requests(requests: DataFrame, tables: Tables) -> DataFrame:
    """Deduplicate reward requests and match each to a customer by RUN, or set its ``refusal``."""
    run_number, check_digit = parse_raw_run("run_ingresado")
    request_cols = ["id_solicitud", "fecha_solicitud", "run_ingresado"]
    parsed = requests.filter(F.col("tipo") == REWARD_REQUEST).select(
        *request_cols, run_number.alias("numrun"), check_digit.alias("check")
    )
    customers = get_customers_with_type(tables).select(
        "nro_cliente", "numrun", F.upper("dvrun").alias("check")
    )
    rejection_reason = first_match(
        [
            (F.col("numrun").isNull(), "invalid_run"),
            (F.col("nro_cliente").isNull(), "unknown_customer"),
        ]
    )
    resolved = lookup_once(
        parsed, customers, ["numrun", "check"], ["id_solicitud"], "left"
    )
    return resolved.select(
        *request_cols, "nro_cliente", rejection_reason.alias("refusal")
    )


def grant_rewards(
    requests: DataFrame,
    release: Release,
    tables: Tables,
    run_date: date,
    rules: LoyaltyRules,
) -> tuple[DataFrame, DataFrame]:
    """Process reward requests and return the inserted rewards and the new log entries.

    A customer's earliest request inserts their reward, unless one already exists. Logged requests
    are skipped, so reruns are idempotent for both tables.
    """
    warehouse = release.warehouse
    log_partition = key_block("id_solicitud")
    partitions = collect_partitions(requests, log_partition)
    processed = warehouse.read_or_empty(
        REWARD_REQUESTS, REWARD_REQUESTS_SCHEMA, partitions
    )
    pending = materialize(
        resolve_requests(requests, tables).join(processed, "id_solicitud", "anti")
    )
    first_requests = pending.groupBy("nro_cliente").agg(
        F.min("id_solicitud").alias("id_solicitud")
    )
    loans = lookup(tables[LOANS], first_requests, ["nro_cliente"], [LOAN], "semi")
    rewards = build_reward_rows(
        tables.replacing(credito_cliente=loans), run_date.year - 1, rules
    )

    unrewarded_customers = first_requests.join(
        get_rewarded_customers(warehouse, pending), "nro_cliente", "anti"
    )
    new_rewards = rewards.join(unrewarded_customers, "nro_cliente", "semi")
    release.keep_sorted(REWARDS, ["nro_cliente"])
    inserted_rewards = release.append_partitions(
        REWARDS, new_rewards, reward_partition()
    )
    rewarded_requests = first_requests.join(inserted_rewards, "nro_cliente").select(
        "id_solicitud", "monto_pesos_todosuma"
    )
    is_inserted = F.col("monto_pesos_todosuma").isNotNull()
    outcome = F.coalesce(
        "refusal", F.when(is_inserted, "inserted").otherwise("already_present")
    )
    outcomes = pending.join(rewarded_requests, "id_solicitud", "left").withColumn(
        "outcome", outcome
    )
    return inserted_rewards, release.append_partitions(
        REWARD_REQUESTS, outcomes.select(processed.columns), log_partition
    )


def run_loyalty_rewards(
    tables: Tables,
    warehouse: Warehouse,
    *,
    run_date: date = RUN_DATE,
    rules: LoyaltyRules = LoyaltyRules(),
) -> RunResult:
    """Rebuild the reward table for all customers from loans in the year before ``run_date``."""
    year = run_date.year - 1
    with warehouse.release() as release:
        release.keep_sorted(REWARDS, ["nro_cliente"])
        rewards = release.replace(
            REWARDS, build_reward_rows(tables, year, rules), reward_partition()
        )
    metrics = {"year": year, "rows": release.rows(REWARDS)}
    return report("loyalty rewards", release, {REWARDS: rewards}, **metrics)


def run_loyalty_requests(
    tables: Tables,
    warehouse: Warehouse,
    *,
    run_date: date = RUN_DATE,
    rules: LoyaltyRules = LoyaltyRules(),
) -> RunResult:
    """Insert at most one reward per requesting customer and log each request's outcome."""
    with warehouse.release() as release:
        inserted_rewards, log_entries = grant_rewards(
            tables["solicitud"], release, tables, run_date, rules
        )
    return report(
        "loyalty requests",
        release,
        {REWARDS: inserted_rewards, REWARD_REQUESTS: log_entries},
        requests=release.rows(REWARD_REQUESTS),
        inserted=release.rows(REWARDS),
    )


def loan_loyalty_rewards(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    run_date: date = RUN_DATE,
    rules: LoyaltyRules = LoyaltyRules(),
) -> DataFrame:
    """Run :func:`run_loyalty_rewards` and return the rewards in descending customer ID order."""
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    result = run_loyalty_rewards(tables, warehouse, run_date=run_date, rules=rules)
    return result.tables[REWARDS].orderBy(F.desc("nro_cliente"))


def loan_loyalty_requests(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    run_date: date = RUN_DATE,
    rules: LoyaltyRules = LoyaltyRules(),
) -> DataFrame:
    """Run :func:`run_loyalty_requests` and return the outcome of every request processed so far."""
    warehouse = Warehouse(spark, output)
    run_loyalty_requests(
        Tables.open(spark, source), warehouse, run_date=run_date, rules=rules
    )
    return warehouse.read(REWARD_REQUESTS).drop("run_ingresado")

"""Business rules for validating deferral requests and applying them to a repayment schedule.

A *deferral* is a row with a loan, the number of instalments to add (``cuotas_postergar``), the
surcharge rate ``tasa``, and the preceding instalment (``last_number``, ``last_due``,
``last_value``). If ``waived`` is true, that instalment is written off as paid.

Surcharges compound, so an amount can overflow a bigint. That amount and all later ones are then
null, and :func:`overflowed` returns the affected deferrals.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.functions.dates import in_year, is_month_end, shift_due_date
from cuadre.functions.money import RATE_TYPE, compound_surcharge, apply_surcharge
from cuadre.functions.rules import first_match, name_contains
from cuadre.operators.changes import update_by_key
from cuadre.operators.joins import lookup, lookup_once
from cuadre.operators.ordering import partition_by_range, with_preceding_sums
from cuadre.operators.summaries import last_row_per_group
from cuadre.sources.catalog import get_code_list
from cuadre.sources.schemas import INSTALMENT_KEY
from cuadre.sources.tables import Tables

LOANS = "credito_cliente"
SCHEDULE = "cuota_credito_cliente"
LOAN = "nro_solic_credito"

# The ``tipo`` value that identifies a deferral request.
DEFERRAL_REQUEST = "POSTERGACION"
_RATE_PRECISION = Decimal("0.0001")


@dataclass(frozen=True)
class ProductRule:
    """Deferral rule for loans whose upper-cased product name contains ``word``.

    A request may defer 1 to ``most`` instalments. If it defers more than ``free``, ``surcharge``
    (0.01 is 1%) applies to each of them.
    """

    word: str
    label: str
    surcharge: Decimal
    most: int = 1
    free: int = 0

    def __post_init__(self) -> None:
        if self.most < 1:
            raise ValueError(f"{self.label} must allow at least one instalment")
        if self.surcharge < 0 or self.surcharge % _RATE_PRECISION:
            raise ValueError(
                f"{self.label} needs a surcharge of 0 or more, to four decimals"
            )


@dataclass(frozen=True)
class DeferralRules:
    """Deferral configuration. Each loan uses the first matching product rule.

    Customers who applied for ``waiver_loans`` or more loans last year qualify for the waiver.
    """

    products: tuple[ProductRule, ...] = (
        ProductRule("HIPOTEC", "HIPOTECARIO", Decimal("0.005"), most=2, free=1),
        ProductRule("CONSUM", "CONSUMO", Decimal("0.01")),
        ProductRule("AUTOMOT", "AUTOMOTRIZ", Decimal("0.02")),
    )
    waiver_loans: int = 2


def get_last_instalments(schedule: DataFrame) -> DataFrame:
    """Return each loan's highest-numbered instalment, regardless of due date or payment status."""
    return last_row_per_group(schedule, [LOAN], "nro_cuota")


def get_loan_terms(
    tables: Tables, loans: DataFrame, last_instalments: DataFrame, rules: DeferralRules
) -> DataFrame:
    """Join each loan to its ``product`` rule and last instalment, if any.

    Loans whose product is not in the catalog are dropped.
    """
    product_rule = first_match(
        (
            name_contains("nombre", rule.word),
            F.struct(
                F.lit(rule.label).alias("label"),
                F.lit(rule.surcharge).cast(RATE_TYPE).alias("surcharge"),
                F.lit(rule.most).alias("most"),
                F.lit(rule.free).alias("free"),
            ),
        )
        for rule in rules.products
    )
    products = get_code_list(tables, "credito", "cod_credito").withColumn(
        "product", product_rule
    )
    schedule_ends = last_instalments.select(
        LOAN,
        F.col("nro_cuota").alias("last_number"),
        F.col("fecha_venc_cuota").alias("last_due"),
        F.col("valor_cuota").alias("last_value"),
        F.col("valor_cuota").isNotNull().alias("had_value"),
        F.col("fecha_pago_cuota").isNull().alias("was_open"),
    )
    matched_loans = loans.join(products, "cod_credito")
    return matched_loans.select(LOAN, "nro_cliente", "cod_credito", "product").join(
        schedule_ends, LOAN, "left"
    )


def surcharge_rate() -> Column:
    """Return the surcharge rate based on the ``product`` and ``cuotas_postergar`` columns."""
    is_exempt = F.col("cuotas_postergar") <= F.col("product.free")
    return F.when(is_exempt, F.lit(0).cast(RATE_TYPE)).otherwise(
        F.col("product.surcharge")
    )


def validate_requests(requests: DataFrame, terms: DataFrame) -> DataFrame:
    """Deduplicate deferral requests and add their loan terms and validation ``outcome``.

    Each request is validated independently of the others.
    """
    deferral_requests = requests.filter(F.col("tipo") == DEFERRAL_REQUEST).select(
        "id_solicitud", "nro_cliente", LOAN, "cuotas_postergar"
    )
    count = F.col("cuotas_postergar")
    rejection_rules = [
        (F.col("cod_credito").isNull(), "not_found"),
        (F.col("product").isNull(), "unknown_product"),
        (count.isNull() | ~count.between(1, F.col("product.most")), "bad_count"),
        (F.col("last_number").isNull(), "no_instalments"),
    ]
    return (
        lookup_once(
            deferral_requests, terms, [LOAN, "nro_cliente"], ["id_solicitud"], "left"
        )
        .withColumn("outcome", first_match(rejection_rules, "accepted"))
        .withColumn("tasa", F.when(is_accepted(), surcharge_rate()))
    )


def is_accepted() -> Column:
    """Return true for requests that passed validation."""
    return F.col("outcome") == "accepted"


def with_waiver(
    df: DataFrame, row_key: str, loans: DataFrame, year: int, rules: DeferralRules
) -> DataFrame:
    """Add ``waived``: whether the customer applied for enough ``loans`` in ``year`` to qualify."""
    repeat_borrowers = (
        loans.filter(in_year("fecha_solic_cred", year))
        .groupBy("nro_cliente")
        .agg((F.count("*") >= rules.waiver_loans).alias("waived"))
        .filter("waived")
    )
    flagged = lookup(df, repeat_borrowers, ["nro_cliente"], [row_key], "left")
    return flagged.fillna({"waived": False})


def chain_deferrals(deferrals: DataFrame) -> DataFrame:
    """Update each deferral to start after the instalments added by the loan's earlier deferrals.

    Cumulative sums of the preceding months and surcharges determine each deferral's preceding
    instalment, which avoids replaying requests one at a time. The only path-dependent rule is that
    once a due date falls on a month-end, all later due dates do too.
    """
    prior_months = F.col("months_before")
    prior_surcharges = F.col("surcharges_before")
    cumulative = with_preceding_sums(
        partition_by_range(deferrals, LOAN, "id_solicitud"),
        [LOAN],
        ["id_solicitud"],
        months_before=F.col("cuotas_postergar"),
        surcharges_before=(F.col("tasa") > 0).cast("bigint"),
    )
    due_date = F.add_months("last_due", prior_months.cast("int"))
    first_month_ends = (
        cumulative.filter(is_month_end(due_date))
        .groupBy(LOAN)
        .agg(F.min(prior_months).alias("landed_at"))
    )
    chained = lookup(
        cumulative, first_month_ends, [LOAN], ["id_solicitud"], "left"
    ).withColumns(
        {
            "last_number": F.col("last_number") + prior_months,
            "last_due": F.when(
                prior_months >= F.col("landed_at"), F.last_day(due_date)
            ).otherwise(due_date),
            "last_value": compound_surcharge(
                F.col("last_value"), F.col("product.surcharge"), prior_surcharges
            ),
        }
    )
    return chained.select(deferrals.columns)


def schedule_end_columns() -> list[Column]:
    """Return the last instalment's ``amount``, ``last_number`` and ``last_due`` after deferral."""
    count = F.col("cuotas_postergar")
    return [
        apply_surcharge(F.col("last_value"), F.col("tasa")).alias("amount"),
        (F.col("last_number") + count).alias("last_number"),
        shift_due_date(F.col("last_due"), count).alias("last_due"),
    ]


def overflowed(deferrals: DataFrame) -> DataFrame:
    """Return deferrals whose amount is null because it or an earlier one overflowed a bigint.

    Deferrals whose original instalment amount was already null are excluded.
    """
    is_amount_null = apply_surcharge(F.col("last_value"), F.col("tasa")).isNull()
    return deferrals.filter(F.col("had_value") & is_amount_null).select(
        "id_solicitud", LOAN
    )


def generate_deferred_instalments(deferrals: DataFrame) -> DataFrame:
    """Explode each deferral into new monthly instalments of equal amount."""
    month_offset = F.col("step")
    return deferrals.withColumn(
        "step", F.explode(F.sequence(F.lit(1), "cuotas_postergar"))
    ).select(
        LOAN,
        (F.col("last_number") + month_offset).alias("nro_cuota"),
        "id_solicitud",
        shift_due_date(F.col("last_due"), month_offset).alias("fecha_venc_cuota"),
        apply_surcharge(F.col("last_value"), F.col("tasa")).alias("valor_cuota"),
    )


def apply_deferrals(schedule: DataFrame, deferrals: DataFrame) -> DataFrame:
    """Append the new instalments as unpaid and mark waived ones as paid on their due date."""
    new_instalments = generate_deferred_instalments(deferrals).drop("id_solicitud")
    waivers = deferrals.filter("waived").select(
        LOAN,
        F.col("last_number").alias("nro_cuota"),
        F.col("last_due").alias("fecha_pago_cuota"),
        F.col("last_value").alias("monto_pagado"),
    )
    extended = schedule.unionByName(new_instalments, allowMissingColumns=True)
    return update_by_key(extended, waivers, INSTALMENT_KEY)

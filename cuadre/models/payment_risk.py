"""Predict which clinic bills, loans and building fees will not be paid on time.

Each model trains on the rows before a time-based split and scores those after it. To avoid target
leakage, no feature of a scored row depends on its own outcome or on a later one.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.defaults import MATURITY_CUT_OFF, RUN_DATE
from cuadre.functions.dates import days_late
from cuadre.models.fitting import fit_logistic_regression, smoothed_mean
from cuadre.operators.joins import lookup, lookup_once
from cuadre.plans.buildings.bills import BILLS, PAYMENTS, PERIOD, with_unpaid_flag
from cuadre.plans.clinic.visits import VISITS, payment_delay_days
from cuadre.plans.loans.deferral_rules import LOAN, SCHEDULE
from cuadre.plans.loans.portfolio import is_missed
from cuadre.sources.schemas import BILL_KEY, FLAT_KEY
from cuadre.sources.scratch import materialize
from cuadre.sources.tables import Source, Tables

# Loan features come from instalments 1 to 3, and the label from instalments 4 to 6.
_OBSERVED_INSTALMENTS = 3
_LABEL_INSTALMENTS = 6
_MAX_DELAY_DAYS = 90
_MAX_AGE = 100
# Weight of the global positive rate, in rows, when target encoding a category or a person.
_CATEGORY_PRIOR_ROWS = 50
_PERSON_PRIOR_ROWS = 4


def late_payment_model(
    spark: SparkSession, source: Source, *, year: int = RUN_DATE.year
) -> DataFrame:
    """Predict the probability that each clinic bill due in ``year`` is paid late or never.

    Features are the target-encoded specialty and patient, the price, payment term and patient age.
    """
    tables = Tables.open(spark, source)
    due_date = F.col("fecha_venc_pago")
    patients = tables["persona"].select(
        F.col("numrun").alias("pac_run"), "fecha_nacimiento"
    )
    visits = tables[VISITS].filter(due_date < F.lit(date(year + 1, 1, 1)))
    bills = materialize(
        lookup_once(visits, patients, ["pac_run"], ["ate_id"], "left").select(
            "ate_id",
            "pac_run",
            "esp_id",
            F.log("costo").alias("log_price"),
            F.log1p(F.datediff(due_date, "fecha_atencion")).alias("log_term"),
            _clip(F.year(due_date) - F.year("fecha_nacimiento"), 0, _MAX_AGE).alias(
                "age"
            ),
            F.coalesce(payment_delay_days() > 0, F.lit(True)).alias("is_late"),
            (due_date < F.lit(date(year, 1, 1))).alias("is_training"),
        )
    )
    encoder = _TargetEncoder(bills, label="is_late", row_key="ate_id")
    bills = encoder.add(encoder.add(bills, "esp_id"), "pac_run", few_rows_each=True)
    features = [F.col("pac_run_record"), F.col("esp_id_record")]
    features += _with_missing_flags("log_price", "log_term", "age")
    return _fit_and_score(bills, ["ate_id"], "is_late", features)


def loan_default_model(
    spark: SparkSession,
    source: Source,
    *,
    split: date = date(2025, 7, 1),
    cut_off: date = MATURITY_CUT_OFF,
) -> DataFrame:
    """Predict the probability that each loan granted since ``split`` misses instalment 4, 5 or 6.

    Features are payment behaviour on instalments 1 to 3 and the target-encoded product and
    customer type.
    """
    tables = Tables.open(spark, source)
    instalment_number = F.col("nro_cuota")
    is_observed = instalment_number <= _OBSERVED_INSTALMENTS
    clipped_delay = _clip(
        days_late("fecha_venc_cuota", "fecha_pago_cuota"), 0, _MAX_DELAY_DAYS
    )
    is_unpaid = F.col("fecha_pago_cuota").isNull()
    delay = F.when(is_unpaid, _MAX_DELAY_DAYS).otherwise(F.zeroifnull(clipped_delay))
    has_matured = (instalment_number == _LABEL_INSTALMENTS) & (
        F.col("fecha_venc_cuota") < F.lit(cut_off)
    )
    payment_features = {
        "missed": F.count_if(is_observed & is_missed()),
        "paid_short": F.count_if(is_observed & (F.col("saldo_por_pagar") > 0)),
        "usual_delay": F.avg(F.when(is_observed, F.log1p(delay))),
        "latest_delay": F.max_by(
            F.log1p(delay), F.when(is_observed, instalment_number)
        ),
    }
    matured_loans = (
        tables[SCHEDULE]
        .filter(instalment_number.between(1, _LABEL_INSTALMENTS))
        .groupBy(LOAN)
        .agg(
            F.bool_or(has_matured).alias("has_matured"),
            F.bool_or(~is_observed & is_missed()).alias("goes_bad"),
            *(
                F.zeroifnull(expr).alias(name)
                for name, expr in payment_features.items()
            ),
        )
        .filter("has_matured")
        .join(tables["credito_cliente"].dropna(subset="fecha_otorga_cred"), LOAN)
        .withColumn("is_training", F.col("fecha_otorga_cred") < F.lit(split))
    )
    customers = tables["cliente"].select("nro_cliente", "cod_tipo_cliente")
    loans = materialize(
        lookup(matured_loans, customers, ["nro_cliente"], [LOAN], "left")
    )
    encoder = _TargetEncoder(loans, label="goes_bad", row_key=LOAN)
    loans = encoder.add(encoder.add(loans, "cod_credito"), "cod_tipo_cliente")
    features = [*payment_features, "cod_credito_record", "cod_tipo_cliente_record"]
    return _fit_and_score(loans, [LOAN], "goes_bad", list(map(F.col, features)))


def fee_nonpayment_model(
    spark: SparkSession,
    source: Source,
    *,
    training: tuple[int, int] = (202501, 202512),
    scored: tuple[int, int] = (202601, 202606),
) -> DataFrame:
    """Predict the probability that each building bill in the ``scored`` periods goes unpaid.

    Features come from the flat's payment history.
    """
    tables = Tables.open(spark, source)
    period = F.col(PERIOD)
    flat_window = Window.partitionBy(*FLAT_KEY).orderBy(period)
    preceding_window = flat_window.rowsBetween(Window.unboundedPreceding, -1)
    unpaid = F.col("is_unpaid").cast("int")
    unpaid_rate = smoothed_mean(
        F.sum(unpaid).over(preceding_window),
        F.count("*").over(preceding_window),
        0.5,
        weight=1,
    )
    history_features = {
        "record": _log_odds(unpaid_rate),
        "is_new": F.lag(unpaid).over(flat_window).isNull(),
        **{
            f"unpaid_{lag}_ago": F.lag(unpaid, lag, 0).over(flat_window)
            for lag in (1, 2, 3)
        },
    }
    is_in_scope = period <= scored[1]
    bills = (
        with_unpaid_flag(
            tables[BILLS].filter(is_in_scope), tables[PAYMENTS].filter(is_in_scope)
        )
        .select(
            *BILL_KEY,
            "is_unpaid",
            *(expr.alias(name) for name, expr in history_features.items()),
        )
        .withColumn("is_training", period.between(*training))
        .filter(F.col("is_training") | period.between(*scored))
    )
    return _fit_and_score(
        bills, list(BILL_KEY), "is_unpaid", list(map(F.col, history_features))
    )


def _fit_and_score(
    rows: DataFrame, key: list[str], label: str, features: list[Column]
) -> DataFrame:
    """Fit on the ``is_training`` rows and return predicted probabilities for the remaining rows."""
    rows = materialize(rows)
    probability = fit_logistic_regression(rows.filter("is_training"), label, features)
    return rows.filter(~F.col("is_training")).select(
        *key, label, probability.alias("probability")
    )


class _TargetEncoder:
    """Encodes each category as the log-odds of the label among its training rows."""

    def __init__(self, rows: DataFrame, label: str, row_key: str) -> None:
        self._training = rows.filter("is_training")
        self._label = label
        self._row_key = row_key
        self._tally = [F.count("*").alias("seen"), F.count_if(label).alias("hits")]
        row_count, positive_count = self._training.agg(*self._tally).first()
        self._overall = (positive_count + 1) / (row_count + 2)

    def add(
        self, rows: DataFrame, category: str, *, few_rows_each: bool = False
    ) -> DataFrame:
        """Add the encoded ``<category>_record``, smoothing rare categories toward the global rate.

        With ``few_rows_each``, training rows use leave-one-out encoding to avoid target leakage.
        """
        row_count = F.col("seen")
        positive_count = F.col("hits")
        weight = _CATEGORY_PRIOR_ROWS
        if few_rows_each:
            is_training = F.col("is_training")
            row_count = row_count - is_training.cast("int")
            positive_count = positive_count - (is_training & F.col(self._label)).cast(
                "int"
            )
            weight = _PERSON_PRIOR_ROWS
        category_counts = materialize(
            self._training.groupBy(category).agg(*self._tally)
        )
        encoding = _log_odds(
            smoothed_mean(positive_count, row_count, self._overall, weight)
        )
        joined = lookup(rows, category_counts, [category], [self._row_key], "left")
        return joined.select(*rows.columns, encoding.alias(f"{category}_record"))


def _with_missing_flags(*names: str) -> list[Column]:
    return [
        feature
        for name in names
        for feature in (F.zeroifnull(name), F.col(name).isNull())
    ]


def _clip(value: Column, low: int, high: int) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))

"""Late-payment fines for bills due in the year before an accreditation."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.defaults import RUN_DATE
from cuadre.functions.money import percent_of
from cuadre.functions.rules import first_match
from cuadre.functions.text import truncate_text, match_key, trimmed_parts_name
from cuadre.operators.bands import with_bands
from cuadre.operators.joins import lookup_once
from cuadre.operators.ordering import sort_for_report
from cuadre.plans.clinic.text_repair import get_corrected_code_list
from cuadre.plans.clinic.visits import VISITS, payment_delay_days
from cuadre.plans.runs import RunResult, report
from cuadre.sources.catalog import get_band_list
from cuadre.sources.schemas import PERSON_NAMES
from cuadre.sources.tables import Source, Tables
from cuadre.sources.warehouse import Output, Warehouse

FINES = "pago_moroso"

# Pesos per day late, keyed by normalized specialty name. Other specialties default to 0.
DAILY_RATES = MappingProxyType(
    {
        "MEDICINA GENERAL": 1100,
        "CIRUGIA GENERAL": 1200,
        "DERMATOLOGIA": 1200,
        "ORTOPEDIA Y TRAUMATOLOGIA": 1300,
        "INMUNOLOGIA": 1700,
        "OTORRINOLARINGOLOGIA": 1700,
        "FISIATRIA": 1900,
        "MEDICINA INTERNA": 1900,
        "PSIQUIATRIA ADULTOS": 2000,
        "CIRUGIA DIGESTIVA": 2300,
        "REUMATOLOGIA": 2300,
    }
)
# Maximum lengths of the patient and specialty names in the output table.
NAME_WIDTH = 50
SPECIALTY_WIDTH = 30


def age_bands(tables: Tables) -> DataFrame:
    """Return the age bands for senior discounts."""
    return get_band_list(tables, "porc_descto_3ra_edad")


def late_bills(
    tables: Tables, year: int, daily_rates: Mapping[str, int], how: str
) -> DataFrame:
    """Return bills due in ``year`` and paid late, with their patient, daily rate and fine.

    Applies the highest discount for the patient's age on 31 December, rounded to a whole percent.
    """
    tables.require(VISITS, "persona", "catalogo")
    paid_late = tables.of_years(VISITS, "fecha_venc_pago", year).filter(
        payment_delay_days() > 0
    )
    patients = tables["persona"].withColumn("pac_run", F.col("numrun"))
    rate = first_match(
        ((F.col("key") == name, amount) for name, amount in daily_rates.items()), 0
    )
    specialties = (
        get_corrected_code_list(tables, "especialidad", "esp_id")
        .withColumn("key", match_key("nombre"))
        .withColumn("daily_rate", rate)
    )
    bills = lookup_once(paid_late, patients, ["pac_run"], ["ate_id"], how)
    age = year - F.year("fecha_nacimiento")
    banded = with_bands(bills.join(specialties, "esp_id", how), age, age_bands(tables))
    discount = F.greatest(F.round("max_percent"), F.lit(0))
    base_fine = payment_delay_days().cast("bigint") * F.col("daily_rate")
    return banded.withColumn("monto_multa", percent_of(base_fine, 100 - discount))


def build_fines(tables: Tables, year: int, daily_rates: Mapping[str, int]) -> DataFrame:
    """Build one fine per bill due in ``year`` and paid late. Unpaid bills are excluded."""
    return late_bills(tables, year, daily_rates, "inner").select(
        "pac_run",
        F.col("dv_run").alias("pac_dv_run"),
        truncate_text(trimmed_parts_name(*PERSON_NAMES), NAME_WIDTH).alias(
            "pac_nombre"
        ),
        "ate_id",
        "fecha_venc_pago",
        "fecha_pago",
        payment_delay_days().cast("bigint").alias("dias_morosidad"),
        truncate_text("nombre", SPECIALTY_WIDTH).alias("especialidad_atencion"),
        "monto_multa",
    )


def run_late_payment_fines(
    tables: Tables,
    warehouse: Warehouse,
    *,
    accreditation_year: int = RUN_DATE.year,
    daily_rates: Mapping[str, int] = DAILY_RATES,
) -> RunResult:
    """Rebuild the fines table for the year before the accreditation."""
    year = accreditation_year - 1
    with warehouse.release() as release:
        fines = release.replace(FINES, build_fines(tables, year, daily_rates))
    metrics = {"year": year, "rows": release.rows(FINES)}
    return report("late-payment fines", release, {FINES: fines}, **metrics)


def late_payment_fines(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    accreditation_year: int = RUN_DATE.year,
    daily_rates: Mapping[str, int] = DAILY_RATES,
) -> DataFrame:
    """Run :func:`run_late_payment_fines` and return the fines sorted by due date and name."""
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    result = run_late_payment_fines(
        tables,
        warehouse,
        accreditation_year=accreditation_year,
        daily_rates=daily_rates,
    )
    return sort_for_report(
        result.tables[FINES], "fecha_venc_pago", "pac_nombre", "ate_id"
    )


def unfined_late_bills(
    spark: SparkSession,
    source: Source,
    *,
    accreditation_year: int = RUN_DATE.year,
    daily_rates: Mapping[str, int] = DAILY_RATES,
) -> DataFrame:
    """Return bills paid late that have no positive fine, with the first matching reason."""
    bills = late_bills(
        Tables.open(spark, source), accreditation_year - 1, daily_rates, "left"
    )
    reason = first_match(
        [
            (F.col("numrun").isNull(), "unknown_patient"),
            (F.col("daily_rate").isNull(), "unlisted_specialty"),
            (F.col("daily_rate") == 0, "no_daily_rate"),
            (F.col("monto_multa") <= 0, "full_discount"),
        ]
    )
    days_late = payment_delay_days().alias("days_late")
    classified = bills.select(
        "ate_id", "pac_run", "esp_id", days_late, reason.alias("reason")
    )
    return classified.filter(F.col("reason").isNotNull())

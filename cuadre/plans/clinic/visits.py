"""Visit and billing helpers shared by the clinic jobs."""

from pyspark.sql import Column, DataFrame

from cuadre.functions.dates import days_late
from cuadre.sources.catalog import get_code_list
from cuadre.sources.tables import Tables

VISITS = "atencion"


def deduplicate_visits(visits: DataFrame) -> DataFrame:
    """Deduplicate visits by ``ate_id``, since a visit may be delivered more than once."""
    return visits.dropDuplicates(["ate_id"])


def filter_known_specialties(visits: DataFrame, tables: Tables) -> DataFrame:
    """Keep only visits whose specialty is in the catalog."""
    return visits.join(
        get_code_list(tables, "especialidad", "esp_id").select("esp_id"), "esp_id"
    )


def payment_delay_days() -> Column:
    """Return the payment delay in calendar days, or null if the visit is unbilled or unpaid."""
    return days_late("fecha_venc_pago", "fecha_pago")

"""Assign doctors with fewer visits than the yearly maximum to public health services."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.defaults import RUN_DATE
from cuadre.functions.identifiers import parse_padded_run, run_padded
from cuadre.functions.rules import first_match
from cuadre.functions.text import (
    concat_non_null,
    truncate_text,
    empty_as_null,
    substring_from_end,
    match_key,
    trimmed_parts_name,
)
from cuadre.operators.ordering import find_case_collisions, with_line_numbers
from cuadre.plans.clinic.text_repair import get_corrected_code_list
from cuadre.plans.clinic.visits import VISITS, deduplicate_visits
from cuadre.plans.runs import RunResult, report
from cuadre.sources.schemas import EMPLOYEE_NAMES
from cuadre.sources.scratch import materialize
from cuadre.sources.tables import Source, Tables
from cuadre.sources.warehouse import Output, Warehouse

POSTINGS = "medico_servicio_comunidad"
# Published with the postings so the report does not depend on any source table.
SURNAMES = "doctor_surnames"

# The services that doctors are posted to.
URGENT_CARE = "Servicio de Atención Primaria de Urgencia (SAPU)"
HOSPITALS = "Hospitales del área de la Salud Pública"
FAMILY_HEALTH = "Centros de Salud Familiar (CESFAM)"
GENERAL_PRACTICE = "Consultorios Generales"

# Output table limits: maximum name length and maximum visit count.
TEXT_WIDTH = 50
MAX_STORED_COUNT = 99


@dataclass(frozen=True)
class PostingRule:
    """Assigns doctors to ``service`` by unit match key and an optional maximum visit count."""

    service: str
    units: tuple[str, ...]
    most_visits: int | None = None

    def applies(self, unit_key: Column, visit_count: Column) -> Column:
        """Return a condition that is true for doctors matching this rule."""
        in_unit = unit_key.isin(*self.units)
        return (
            in_unit
            if self.most_visits is None
            else in_unit & (visit_count <= self.most_visits)
        )


_UNITS_SPLIT_BY_WORKLOAD = (
    "ATENCION URGENCIA",
    "CIRUGIA",
    "CIRUGIA PLASTICA",
    "TRAUMATOLOGIA ADULTO",
)


@dataclass(frozen=True)
class ServiceRules:
    """Ordered posting rules. The first match applies, and ``elsewhere`` is the default service."""

    postings: tuple[PostingRule, ...] = (
        PostingRule(URGENT_CARE, ("ATENCION ADULTO", "ATENCION AMBULATORIA")),
        PostingRule(HOSPITALS, ("CARDIOLOGIA", "ONCOLOGICA", "PACIENTE CRITICO")),
        PostingRule(URGENT_CARE, _UNITS_SPLIT_BY_WORKLOAD, most_visits=3),
        PostingRule(HOSPITALS, _UNITS_SPLIT_BY_WORKLOAD),
        PostingRule(FAMILY_HEALTH, ("PSIQUIATRIA Y SALUD MENTAL",)),
    )
    elsewhere: str = GENERAL_PRACTICE
    mail_domain: str = "medicocktk.cl"


def build_postings(
    tables: Tables, year: int, rules: ServiceRules
) -> tuple[DataFrame, int]:
    """Return postings for doctors below the year's maximum visit count, along with that maximum.

    The maximum may come from an unknown doctor or from the group of visits with a null doctor.
    """
    tables.require(VISITS, "empleado", "catalogo")
    visits = deduplicate_visits(tables.of_years(VISITS, "fecha_atencion", year))
    visit_counts = materialize(
        visits.groupBy("med_run").agg(F.count("*").alias("visits"))
    )
    max_visits = visit_counts.agg(F.max("visits")).first()[0] or 0

    units = get_corrected_code_list(tables, "unidad", "uni_id").withColumn(
        "unit_key", match_key("nombre")
    )
    doctors = (
        tables["empleado"]
        .withColumnRenamed("numrun_emp", "med_run")
        .join(units, "uni_id")
    )
    visit_count = F.zeroifnull("visits")
    unit_key = F.col("unit_key")
    service = first_match(
        (
            (rule.applies(unit_key, visit_count), rule.service)
            for rule in rules.postings
        ),
        rules.elsewhere,
    )
    eligible_doctors = doctors.join(visit_counts, "med_run", "left").filter(
        visit_count < max_visits
    )
    postings = eligible_doctors.select(
        "med_run",
        truncate_text("nombre", TEXT_WIDTH).alias("unidad"),
        run_padded("med_run", "dvrun_emp").alias("run_medico"),
        truncate_text(trimmed_parts_name(*EMPLOYEE_NAMES), TEXT_WIDTH).alias(
            "nombre_medico"
        ),
        _email_address(rules.mail_domain).alias("correo_institucional"),
        F.least(visit_count, F.lit(MAX_STORED_COUNT)).alias("total_aten_medicas"),
        service.alias("destinacion"),
    )
    return postings, max_visits


def doctor_surnames(tables: Tables) -> DataFrame:
    """Return each doctor's paternal surname as ``apaterno``."""
    doctors = tables["empleado"].filter(F.col("uni_id").isNotNull())
    return doctors.select(
        "numrun_emp", empty_as_null("appaterno_emp").alias("apaterno")
    )


def build_posting_report(postings: DataFrame, surnames: DataFrame) -> DataFrame:
    """Add line numbers to postings, ordered by unit and paternal surname.

    The surname join key is parsed from the formatted RUN, which has only eight digits. A doctor
    with a nine-digit RUN is therefore dropped or matched to another doctor's surname.
    """
    joined = postings.join(
        surnames, parse_padded_run("run_medico") == F.col("numrun_emp")
    )
    return with_line_numbers(joined.drop("numrun_emp"), "unidad", "apaterno", "med_run")


def run_community_service(
    tables: Tables,
    warehouse: Warehouse,
    *,
    run_date: date = RUN_DATE,
    rules: ServiceRules = ServiceRules(),
) -> RunResult:
    """Rebuild the postings table from visits in the year before the run date."""
    year = run_date.year - 1
    postings, max_visits = build_postings(tables, year, rules)
    with warehouse.release() as release:
        written = release.replace(POSTINGS, postings)
        release.replace(SURNAMES, doctor_surnames(tables))
    metrics = {"year": year, "most_visits": max_visits, "rows": release.rows(POSTINGS)}
    return report("community service", release, {POSTINGS: written}, **metrics)


def community_service_postings(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    run_date: date = RUN_DATE,
    rules: ServiceRules = ServiceRules(),
) -> DataFrame:
    """Run :func:`run_community_service` and return where each doctor is posted."""
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    result = run_community_service(tables, warehouse, run_date=run_date, rules=rules)
    return result.tables[POSTINGS].select(
        "med_run", "unidad", "total_aten_medicas", "destinacion"
    )


def community_service_contacts(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    rules: ServiceRules = ServiceRules(),
) -> DataFrame:
    """Return the formatted RUN, full name and institutional email of each posted doctor."""
    postings, _ = build_postings(Tables.open(spark, source), run_date.year - 1, rules)
    return postings.select(
        "med_run", "run_medico", "nombre_medico", "correo_institucional"
    )


def community_service_report(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Preview the postings with line numbers, ordered by unit and paternal surname."""
    tables = Tables.open(spark, source)
    postings, _ = build_postings(tables, run_date.year - 1, ServiceRules())
    report_rows = postings.select("med_run", "run_medico", "unidad")
    return build_posting_report(report_rows, doctor_surnames(tables))


def mail_address_collisions(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = RUN_DATE,
    rules: ServiceRules = ServiceRules(),
) -> DataFrame:
    """Find case-insensitive email collisions among posted doctors, ranked by RUN per address."""
    postings, _ = build_postings(Tables.open(spark, source), run_date.year - 1, rules)
    addresses = materialize(postings.select("med_run", "correo_institucional"))
    return find_case_collisions(addresses, "med_run", "correo_institucional")


def _email_address(domain: str) -> Column:
    """Build an email like ``ATno7654321@domain`` from unit, paternal surname and phone number."""
    surname = match_key("appaterno_emp")
    return concat_non_null(
        truncate_text("unit_key", 2),
        F.lower(
            concat_non_null(
                substring_from_end(surname, 3), substring_from_end(surname, 2)
            )
        ),
        F.lpad((F.col("telefono") % 10_000_000).cast("string"), 7, "0"),
        F.lit(f"@{domain}"),
    )

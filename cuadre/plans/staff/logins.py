"""Generate usernames and initial passwords for all employees.

Initial passwords are derived from personal data and stored in plaintext, so they are not secure.
They are intended only for the first sign-in and must be changed immediately.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.defaults import RUN_DATE
from cuadre.functions.dates import completed_years
from cuadre.functions.rules import first_match
from cuadre.functions.text import (
    concat_non_null,
    truncate_text,
    empty_as_null,
    substring_from_end,
    match_key,
    trimmed_parts_name,
)
from cuadre.plans.runs import RunResult, report
from cuadre.sources.catalog import get_code_list
from cuadre.sources.schemas import EMPLOYEE_NAMES
from cuadre.sources.tables import Source, Tables
from cuadre.sources.warehouse import Output, Warehouse

LOGINS = "usuario_clave"
# Table of required IDs that received no login in the latest run.
MISSING_IDS = "missing_ids"

# Employee IDs start at 100 and increment by 10. Every ID up to 320 must have a login.
FIRST_ID = 100
ID_STEP = 10
REQUIRED_IDS = range(FIRST_ID, 321, ID_STEP)
# Employees with fewer years of service than this get JUNIOR_SUFFIX appended to their username.
SENIOR_YEARS = 10
JUNIOR_SUFFIX = "X"


def get_employees_with_status(tables: Tables, how: str = "inner") -> DataFrame:
    """Join employees to their marital status name (``status``) and match key (``status_key``)."""
    statuses = get_code_list(
        tables, "estado_civil", "id_estado_civil", "status"
    ).withColumns(
        {"status_key": match_key("status", "short"), "has_status": F.lit(True)}
    )
    return tables["empleado"].join(statuses, "id_estado_civil", how)


def user_name(run_date: date) -> Column:
    """Build a username from marital status, first name, salary, check digit and years of service.

    Example: ``cMAR5*0K7X``.
    """
    tenure = completed_years("fecha_contrato", run_date)
    years = F.when(tenure < 0, 0).otherwise(tenure)
    return concat_non_null(
        F.lower(truncate_text("status", 1)),
        F.upper(truncate_text("pnombre_emp", 3)),
        F.length(empty_as_null("pnombre_emp")),
        F.lit("*"),
        F.col("sueldo_base") % 10,
        "dvrun_emp",
        years,
        F.when(years < SENIOR_YEARS, JUNIOR_SUFFIX),
    )


def initial_password(run_date: date) -> Column:
    """Such as ``31973999ga100012026``: RUN, birth year, salary, surname, id and month of issue."""
    return concat_non_null(
        F.substring(F.col("numrun_emp").cast("string"), 3, 1),
        F.year("fecha_nac") + 2,
        F.lpad(((F.col("sueldo_base") - 1) % 1000).cast("string"), 3, "0"),
        F.lower(_surname_letters("appaterno_emp")),
        "id_emp",
        F.lit(f"{run_date:%m%Y}"),
    )


def build_login_rows(tables: Tables, run_date: date) -> DataFrame:
    """Build a login row for each employee whose marital status is in the catalog."""
    return get_employees_with_status(tables).select(
        "id_emp",
        "numrun_emp",
        empty_as_null("dvrun_emp").alias("dvrun_emp"),
        trimmed_parts_name(*EMPLOYEE_NAMES).alias("nombre_empleado"),
        user_name(run_date).alias("nombre_usuario"),
        initial_password(run_date).alias("clave_usuario"),
    )


def run_employee_logins(
    tables: Tables,
    warehouse: Warehouse,
    *,
    run_date: date = RUN_DATE,
    required_ids: range = REQUIRED_IDS,
) -> RunResult:
    """Rebuild the login table, publishing it only if every required ID has a row.

    Otherwise, leave the table unchanged and publish the missing IDs to a separate table.
    """
    required = tables.spark.range(
        required_ids.start, required_ids.stop, required_ids.step
    )
    with warehouse.release() as release:
        logins = release.replace(LOGINS, build_login_rows(tables, run_date))
        missing = required.toDF("id_emp").join(logins, "id_emp", "anti")
        if missing_count := missing.count():
            location = f"table {MISSING_IDS} in {warehouse.root.path}"
            release.refuse(
                f"{missing_count} required ids have no login; {location} lists them"
            )
    if missing_count or warehouse.has(MISSING_IDS):
        with warehouse.release() as audit_release:
            missing = audit_release.replace(MISSING_IDS, missing)
    outputs = {LOGINS: logins, MISSING_IDS: missing}
    return report("employee logins", release, outputs, rows=release.rows(LOGINS))


def employee_logins(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    run_date: date = RUN_DATE,
    required_ids: range = REQUIRED_IDS,
) -> DataFrame:
    """Run :func:`run_employee_logins` and return the logins ordered by ID, even if unpublished."""
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    result = run_employee_logins(
        tables, warehouse, run_date=run_date, required_ids=required_ids
    )
    return result.tables[LOGINS].orderBy("id_emp")


def _surname_letters(surname: str) -> Column:
    """Extract two letters from the surname based on marital status."""
    status_contains = F.col("status_key").contains
    first_two = truncate_text(surname, 2)
    return first_match(
        [
            (
                status_contains("CASAD")
                | (status_contains("ACUERDO") & status_contains("UNION")),
                first_two,
            ),
            (
                status_contains("DIVOR") | status_contains("SOLTER"),
                concat_non_null(
                    truncate_text(surname, 1), substring_from_end(surname, 1)
                ),
            ),
            (
                status_contains("VIUD"),
                concat_non_null(
                    substring_from_end(surname, 3), substring_from_end(surname, 2)
                ),
            ),
            (status_contains("SEPAR"), substring_from_end(surname, 2, length=2)),
        ],
        first_two,
    )

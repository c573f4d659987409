"""Annual clinic pipeline: repair text, then rebuild fines and postings from the repaired tables."""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.defaults import RUN_DATE
from cuadre.functions.aggregates import total
from cuadre.plans.clinic.community_service import POSTINGS, run_community_service
from cuadre.plans.clinic.fines import FINES, run_late_payment_fines
from cuadre.plans.clinic.text_repair import TEXT_CHANGES, run_text_repair
from cuadre.plans.clinic.visits import VISITS
from cuadre.plans.runs import (
    CONTROL_TOTALS,
    RunResult,
    build_control_row,
    run_recovery_drill,
    run_stages,
)
from cuadre.sources.tables import Source, Tables
from cuadre.sources.warehouse import Output, Warehouse

CLINIC_TABLES = ("catalogo", "persona", VISITS, "empleado")


def clinic_stages(
    tables: Tables, warehouse: Warehouse, accreditation_year: int
) -> dict[str, Callable[[], RunResult]]:
    """Return the three clinic stages in order; fines and postings read the text repair output."""
    run_date = date(accreditation_year, 1, 1)

    def load_repaired_tables() -> Tables:
        return tables.replacing(
            **{name: warehouse.read(name) for name in ("catalogo", "persona")}
        )

    return {
        "text repair": lambda: run_text_repair(tables, warehouse),
        "fines": lambda: run_late_payment_fines(
            load_repaired_tables(), warehouse, accreditation_year=accreditation_year
        ),
        "postings": lambda: run_community_service(
            load_repaired_tables(), warehouse, run_date=run_date
        ),
    }


def run_accreditation(
    tables: Tables, warehouse: Warehouse, *, accreditation_year: int = RUN_DATE.year
) -> RunResult:
    """Repair text, then rebuild fines and postings.

    An interrupted run is resumed if its input files are unchanged.
    """
    tables.pin(*CLINIC_TABLES)
    year = accreditation_year - 1
    fingerprint = tables.fingerprint(*CLINIC_TABLES)
    stages = clinic_stages(tables, warehouse, accreditation_year)
    run_stages(
        warehouse, "clinic accreditation", str(accreditation_year), fingerprint, stages
    )

    aggregations = {
        TEXT_CHANGES: F.count_distinct("table_name", "row_key"),
        FINES: total("monto_multa"),
        POSTINGS: total("total_aten_medicas"),
    }
    rows = [
        build_control_row(name, year, warehouse.read(name), agg)
        for name, agg in aggregations.items()
    ]
    totals = reduce(DataFrame.unionByName, rows)
    return RunResult("clinic accreditation", {"year": year}, {CONTROL_TOTALS: totals})


def clinic_accreditation_run(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    accreditation_year: int = RUN_DATE.year,
) -> DataFrame:
    """Run the accreditation as a recovery drill and return control totals for its outputs.

    The failure is injected between publishing the fines and publishing the postings.
    """
    tables = Tables.open(spark, source)
    warehouse = Warehouse(spark, output)
    job = partial(run_accreditation, tables, accreditation_year=accreditation_year)
    return run_recovery_drill(job, warehouse, stop_before=POSTINGS).tables[
        CONTROL_TOTALS
    ]

"""Tests for running all jobs and exporting their reports, checked against each job's SQL."""

import re
from datetime import date
from pathlib import Path

import pytest

import cuadre.plans
from cuadre.plans import all_jobs, published
from cuadre.plans.runs import CONTROL_TOTALS, SimulatedFailure, FaultInjectingWarehouse
from cuadre.sources.tables import Tables
from tests.support import rows_of

# Maps each overwritten table to its reference query and control total expression.
OVERWRITTEN_TABLES = {
    "cliente_todosuma": ("loan_loyalty_rewards", "sum(monto_pesos_todosuma)"),
    "usuario_clave": ("employee_logins", "count(DISTINCT nombre_usuario)"),
    "pago_moroso": ("late_payment_fines", "sum(monto_multa)"),
    "medico_servicio_comunidad": (
        "community_service_postings",
        "sum(total_aten_medicas)",
    ),
    "detalle_puntos_tarjeta_catb": ("card_points_detail", "sum(puntos_allthebest)"),
    "resumen_puntos_tarjeta_catb": (
        "card_points_summary",
        "sum(total_puntos_compras + total_puntos_avances + total_puntos_savances)",
    ),
    "detalle_aporte_sbif": ("advance_levy_detail", "sum(aporte_sbif)"),
    "resumen_aporte_sbif": ("advance_levy_summary", "sum(aporte_total_abif)"),
}
CARD_KEY = "nro_tarjeta, nro_transaccion"
CARD_ORDER = "fecha_transaccion, numrun, nro_transaccion"
FINES_ORDER = "fecha_venc_pago, pac_nombre"


def get_job_sql(name: str, year: int = 2026) -> str:
    """Return a job's SQL with its year literals shifted to the given run year."""
    sql = next(Path(cuadre.plans.__file__).parent.rglob(f"{name}.sql")).read_text(
        "utf-8"
    )
    return re.sub(r"\b202[56]", lambda match: str(int(match[0]) + year - 2026), sql)


def test_rejected_jobs_do_not_block_others_and_stay_rejected_after_restart(
    spark, awkward, warehouse
):
    tables = Tables(spark, awkward)
    options = {"run_date": date(2026, 12, 31), "database": "yearly"}
    with pytest.raises(SimulatedFailure):
        all_jobs.run_all_jobs(
            tables, FaultInjectingWarehouse(warehouse, "gasto_comun"), **options
        )
    assert not spark.catalog.tableExists("yearly.gasto_comun_pago_cero")

    result = all_jobs.run_all_jobs(tables, warehouse, **options)
    assert [refusal.partition(":")[0] for refusal in result.refusals] == [
        "logins",
        "levy",
    ]
    totals = rows_of(
        result.tables[CONTROL_TOTALS], "table_name", "published", "row_count"
    )
    new_session = spark.newSession()
    for table, is_published, count in totals:
        assert (
            new_session.sql(f"SELECT count(*) FROM yearly.{table}").first()[0] == count
        )
        assert is_published == (count > 0)

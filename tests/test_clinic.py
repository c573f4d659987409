"""Tests for the clinic jobs, using synthetic people and deliberately corrupted text."""

from datetime import date, datetime

import pytest

from cuadre.functions.text import REPLACEMENT_CHARACTER
from cuadre.plans.clinic.accreditation import CLINIC_TABLES, run_accreditation
from cuadre.plans.clinic.community_service import (
    HOSPITALS,
    POSTINGS,
    URGENT_CARE,
    run_community_service,
)
from cuadre.plans.clinic.fines import FINES, late_payment_fines, unfined_late_bills
from cuadre.plans.clinic.text_repair import (
    TEXT_CHANGES,
    clinic_text_repair,
    run_text_repair,
)
from cuadre.plans.runs import CONTROL_TOTALS, SimulatedFailure, FaultInjectingWarehouse
from tests.support import (
    bands,
    codes,
    make_tables,
    write_and_reload_tables,
    make_records,
    rows_of,
)

DUE_DATE = datetime(2025, 3, 1, 9)


def clinic(spark, workloads=(3, 4, 5, 5)):
    """Build tables for one patient with three bills and a doctor per visit count in `workloads`."""
    bills = make_records(
        "pac_run esp_id fecha_venc_pago fecha_pago",
        *(
            (7, 1, DUE_DATE, paid_at)
            for paid_at in (datetime(2025, 3, 11), datetime(2025, 3, 1, 23), None)
        ),
    )
    visits = make_records(
        "med_run fecha_atencion",
        *(
            (doctor, DUE_DATE)
            for doctor, count in enumerate(workloads)
            for _ in range(count)
        ),
    )
    return make_tables(
        spark,
        catalogo=codes("especialidad", f"Dermatolog{REPLACEMENT_CHARACTER}a")
        + codes("correccion_especialidad", "Dermatología", "Sin destino")
        + codes("unidad", "ATENCIÓN URGENCIA")
        + bands("porc_descto_3ra_edad", (65, 75, "2"), (71, 80, "4.5")),
        persona=make_records(
            "numrun pnombre apaterno fecha_nacimiento",
            (
                7,
                f"Pe{REPLACEMENT_CHARACTER}a",
                f"Pe{REPLACEMENT_CHARACTER}a",
                date(1954, 12, 31),
            ),
        ),
        empleado=make_records(
            "id_emp numrun_emp appaterno_emp telefono uni_id",
            *(
                (doctor, doctor, "Muñoz", 987_654_321, 1)
                for doctor in range(len(workloads))
            ),
        ),
        atencion=[row | {"ate_id": n} for n, row in enumerate(bills + visits)],
    )


def test_fines_only_bills_paid_after_due_date_and_applies_highest_discount(spark):
    def get_fine_amounts(**options):
        return rows_of(
            late_payment_fines(spark, clinic(spark), **options), "monto_multa"
        )

    assert get_fine_amounts() == [(11_400,)]
    assert get_fine_amounts(daily_rates={"DERMATOLOGIA": 1}) == [(10,)]
    assert get_fine_amounts(accreditation_year=2027) == []


def test_every_late_bill_is_fined_or_reported_with_reason(spark):
    tables = make_tables(
        spark,
        catalogo=codes("especialidad", "Medicina general", "Sin tarifa")
        + bands(
            "porc_descto_3ra_edad", (70, 79, "99.4"), (80, 89, "100"), (90, 99, "120")
        ),
        persona=make_records(
            "numrun fecha_nacimiento",
            *((age, date(2025 - age, 1, 1)) for age in (30, 70, 80, 90)),
        ),
        atencion=make_records(
            "ate_id pac_run esp_id fecha_venc_pago fecha_pago",
            *(
                (n, *bill, DUE_DATE, datetime(2025, 3, 3))
                for n, bill in enumerate(
                    zip([30, 70, 80, 90, 30, 30, 1], [1, 1, 1, 1, 2, 3, 1])
                )
            ),
        ),
    )
    fined_bills = late_payment_fines(spark, tables).filter("monto_multa > 0")
    assert rows_of(fined_bills, "ate_id", "monto_multa") == [(0, 2200), (1, 22)]
    assert rows_of(unfined_late_bills(spark, tables)) == [
        (2, 80, 1, 2, "full_discount"),
        (3, 90, 1, 2, "full_discount"),
        (4, 30, 2, 2, "no_daily_rate"),
        (5, 30, 3, 2, "unlisted_specialty"),
        (6, 1, 1, 2, "unknown_patient"),
    ]


def test_postings_exclude_doctors_tied_for_most_visits_and_assign_by_workload(
    spark, warehouse
):
    result = run_community_service(clinic(spark), warehouse)
    assert result.figures == {"year": 2025, "most_visits": 5, "rows": 2}
    assert rows_of(
        warehouse.read(POSTINGS), "med_run", "correo_institucional", "destinacion"
    ) == [
        (0, "ATno7654321@medicocktk.cl", URGENT_CARE),
        (1, "ATno7654321@medicocktk.cl", HOSPITALS),
    ]


def test_year_without_visits_produces_no_postings(spark, warehouse):
    result = run_community_service(clinic(spark, workloads=(0, 0)), warehouse)
    assert result.figures == {"year": 2025, "most_visits": 0, "rows": 0}


def test_text_repair_preserves_rows_and_is_idempotent(spark, warehouse):
    tables = clinic(spark)
    assert run_text_repair(tables, warehouse).figures == {"changed_cells": 2}
    repaired = tables.replacing(
        **{name: warehouse.read(name) for name in ("catalogo", "persona")}
    )
    assert repaired["catalogo"].count() == tables["catalogo"].count()
    assert rows_of(repaired["persona"], "pnombre", "apaterno") == [
        (f"Pe{REPLACEMENT_CHARACTER}a", "Peña")
    ]
    assert rows_of(clinic_text_repair(spark, repaired)) == []

    changes = clinic_text_repair(
        spark, repaired, corrections={"apaterno": {"Peña": "Pena"}}
    )
    assert rows_of(changes) == [("persona", 7, "apaterno", "Peña", "Pena")]


def test_failed_text_repair_publishes_nothing(spark, warehouse):
    with pytest.raises(SimulatedFailure):
        run_text_repair(clinic(spark), FaultInjectingWarehouse(warehouse, TEXT_CHANGES))
    assert not warehouse.has("catalogo")
    assert not warehouse.has("persona")


def test_failed_accreditation_preserves_completed_stages_and_resumes(
    spark, warehouse, tmp_path
):
    tables = write_and_reload_tables(clinic(spark), tmp_path, *CLINIC_TABLES)
    with pytest.raises(SimulatedFailure):
        run_accreditation(tables, FaultInjectingWarehouse(warehouse, POSTINGS))
    fines = warehouse.read(FINES)
    assert rows_of(fines, "pac_nombre") == [(f"Pe{REPLACEMENT_CHARACTER}a  Peña ",)]
    assert not warehouse.has(POSTINGS)

    totals = run_accreditation(tables, warehouse).tables[CONTROL_TOTALS]
    assert warehouse.read(FINES).inputFiles() == fines.inputFiles()
    assert rows_of(totals) == [
        (POSTINGS, 2025, 2, 7),
        (FINES, 2025, 1, 11_400),
        (TEXT_CHANGES, 2025, 2, 2),
    ]


def test_run_for_different_year_does_not_resume_failed_run(spark, warehouse, tmp_path):
    tables = write_and_reload_tables(clinic(spark), tmp_path, *CLINIC_TABLES)
    with pytest.raises(SimulatedFailure):
        run_accreditation(tables, FaultInjectingWarehouse(warehouse, POSTINGS))
    run_accreditation(tables, warehouse, accreditation_year=2027)
    assert rows_of(warehouse.read(FINES)) == []


def test_restart_on_corrected_files_matches_fresh_run(spark, warehouse, tmp_path):
    tables = write_and_reload_tables(clinic(spark), tmp_path, *CLINIC_TABLES)
    with pytest.raises(SimulatedFailure):
        run_accreditation(tables, FaultInjectingWarehouse(warehouse, POSTINGS))
    corrected = clinic(spark).replacing(
        atencion=clinic(spark)["atencion"].filter("ate_id > 0")
    )
    result = run_accreditation(
        write_and_reload_tables(corrected, tmp_path, "atencion"), warehouse
    )
    assert rows_of(result.tables[CONTROL_TOTALS]) == [
        (POSTINGS, 2025, 2, 7),
        (FINES, 2025, 0, 0),
        (TEXT_CHANGES, 2025, 2, 2),
    ]

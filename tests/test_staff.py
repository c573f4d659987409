"""Tests for employee logins. All employees, usernames and passwords are synthetic."""

from datetime import date

from cuadre.plans.staff.login_checks import employee_id_gaps
from cuadre.plans.staff.logins import LOGINS, MISSING_IDS, run_employee_logins
from tests.support import codes, make_tables, rows_of

MARTA = {
    "numrun_emp": 12_345_678,
    "dvrun_emp": "K",
    "pnombre_emp": "Marta",
    "appaterno_emp": "Galvez",
    "sueldo_base": 450_000,
    "fecha_nac": date(1971, 3, 3),
    "fecha_contrato": date(2018, 7, 1),
    "id_estado_civil": 1,
}


def make_staff_tables(spark, *employee_ids):
    employees = [MARTA | {"id_emp": employee_id} for employee_id in employee_ids]
    return make_tables(
        spark, catalogo=codes("estado_civil", "Casado"), empleado=employees
    )


def test_username_and_password_depend_on_run_date(spark, warehouse):
    expected = {
        date(2026, 1, 15): ("cMAR5*0K7X", "31973999ga100012026"),
        date(2028, 7, 1): ("cMAR5*0K10", "31973999ga100072028"),
    }
    for run_date, login in expected.items():
        run_employee_logins(
            make_staff_tables(spark, 100),
            warehouse,
            run_date=run_date,
            required_ids=range(0),
        )
        assert rows_of(warehouse.read(LOGINS), "nombre_usuario", "clave_usuario") == [
            login
        ]


def test_missing_ids_are_reported_and_previous_logins_preserved(spark, warehouse):
    assert run_employee_logins(
        make_staff_tables(spark, *range(100, 330, 10)), warehouse
    ).published
    result = run_employee_logins(
        make_staff_tables(spark, *range(110, 320, 10)), warehouse
    )
    assert rows_of(result.tables[MISSING_IDS]) == rows_of(warehouse.read(MISSING_IDS))
    assert rows_of(warehouse.read(MISSING_IDS)) == [(100,), (320,)]
    assert (result.tables[LOGINS].count(), warehouse.read(LOGINS).count()) == (21, 23)


def test_all_missing_ids_are_stored_on_rejection_and_cleared_on_success(
    spark, warehouse
):
    result = run_employee_logins(
        make_staff_tables(spark, 0), warehouse, required_ids=range(201)
    )
    assert result.refusals == (
        f"200 required ids have no login; table missing_ids in {warehouse.root.path} lists them",
    )
    assert rows_of(warehouse.read(MISSING_IDS)) == [
        (employee_id,) for employee_id in range(1, 201)
    ]
    assert not warehouse.has(LOGINS)
    run_employee_logins(make_staff_tables(spark, 0), warehouse, required_ids=range(1))
    assert rows_of(warehouse.read(MISSING_IDS)) == []


def test_outlier_id_produces_single_gap_range(spark):
    gaps_df = employee_id_gaps(spark, make_staff_tables(spark, 110, 10**18 + 5))
    assert rows_of(gaps_df) == [(100, 100, 1, 0), (120, 10**18, 10**17 - 11, 0)]

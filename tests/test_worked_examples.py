"""Tests for reports on small synthetic datasets, with results hand-computed from business rules."""

from datetime import date, datetime

import pytest

from cuadre.functions.text import REPLACEMENT_CHARACTER
from cuadre.plans.buildings import arrears
from cuadre.plans.buildings.follow_up import fee_notice_follow_up
from cuadre.plans.buildings.projection import fee_arrears_projection
from cuadre.plans.cards.levy_reports import levy_band_gaps, transaction_type_usage
from cuadre.plans.clinic.community_service import mail_address_collisions
from cuadre.plans.clinic.reports import busiest_doctors
from cuadre.plans.clinic.text_repair import damaged_text_suggestions
from cuadre.plans.loans import portfolio
from cuadre.plans.loans.cash_flow import deferral_cash_flow
from cuadre.plans.people.debts import person_debt_exposure
from cuadre.plans.staff.login_checks import login_collisions
from tests.support import bands, codes, make_tables, make_records, rows_of

INSTALMENT_COLUMNS = (
    "nro_solic_credito nro_cuota fecha_venc_cuota fecha_pago_cuota valor_cuota"
)


def make_single_flat_tables(spark, bills, payments):
    """Build one flat's bills (period, amount, payer) and payments (period, amount, day in June 2026)."""
    flat_key = {"id_edif": 1, "nro_depto": 1}
    bill_records = make_records("anno_mes_pcgc monto_total_gc numrun_rpgc", *bills)
    payment_records = make_records(
        "anno_mes_pcgc monto_cancelado fecha_cancelacion",
        *((period, amount, date(2026, 6, day)) for period, amount, day in payments),
    )
    return make_tables(
        spark,
        gasto_comun=[row | flat_key for row in bill_records],
        pago_gasto_comun=[row | flat_key for row in payment_records],
    )


def test_loan_ageing_uses_oldest_overdue_instalment(spark):
    tables = make_tables(
        spark,
        catalogo=codes("credito", "Consumo"),
        credito_cliente=make_records(
            "nro_solic_credito cod_credito fecha_otorga_cred",
            *((n, 1, date(2026, 1, 1)) for n in (1, 2, 3, 4)),
            (5, 1, date(2026, 7, 1)),
        ),
        cuota_credito_cliente=make_records(
            INSTALMENT_COLUMNS,
            (1, 1, date(2026, 6, 1), None, 10),
            (2, 1, date(2026, 5, 31), date(2026, 7, 1), 20),
            (2, 2, date(2026, 6, 30), None, None),
            (3, 1, date(2026, 1, 5), date(2026, 6, 30), 40),
            (3, 2, date(2026, 7, 1), None, 80),
        ),
    )
    assert rows_of(portfolio.loan_arrears_ageing(spark, tables)) == [
        (1, "1-30", 1, 1, 10),
        (1, "31-60", 1, 2, 20),
        (1, "61-90", 0, 0, 0),
        (1, "current", 2, 0, 0),
        (1, "over_90", 0, 0, 0),
    ]


def test_vintage_curve_counts_loans_from_first_delinquent_instalment(spark):
    due_date = date(2025, 4, 1)
    tables = make_tables(
        spark,
        credito_cliente=make_records(
            "nro_solic_credito fecha_otorga_cred",
            *((n, date(2025, 1, n)) for n in range(1, 6)),
        ),
        cuota_credito_cliente=make_records(
            INSTALMENT_COLUMNS,
            (1, 1, due_date, date(2025, 5, 1), 1),
            (2, 3, due_date, date(2025, 5, 2), 1),
            (3, 11, due_date, None, 1),
            (4, 1, date(2026, 12, 1), None, 1),
        ),
    )
    delinquent_counts = [0, 0, 1, 1, 1, 1, 1, 1, 1, 1, 2, 2]
    expected = [
        (202501, n, 4, count, count / 4) for n, count in enumerate(delinquent_counts, 1)
    ]
    assert rows_of(portfolio.loan_vintage_curves(spark, tables)) == expected


def test_schedule_audit_flags_missing_instalments_and_shifted_due_dates(spark):
    month_days = {2: (2, 28), 3: (3, 28), 4: (4, 30), 7: (7, 31)}
    due_dates = {1: None} | {
        n: date(2025, *month_day) for n, month_day in month_days.items()
    }
    rows = make_records(
        INSTALMENT_COLUMNS, *((1, n, due, None, 1) for n, due in due_dates.items())
    )
    audit_df = portfolio.schedule_calendar_audit(
        spark, make_tables(spark, cuota_credito_cliente=rows)
    )
    assert rows_of(audit_df) == [
        (1, 1, None, date(2025, 1, 31), 0),
        (1, 3, date(2025, 3, 28), date(2025, 3, 31), 0),
        (1, 7, date(2025, 7, 31), date(2025, 7, 31), 2),
    ]


def test_cash_flow_reflects_waivers_and_added_instalments(spark):
    may = date(2026, 5, 10)
    tables = make_tables(
        spark,
        catalogo=codes("credito", "Consumo"),
        credito_cliente=make_records(
            "nro_solic_credito nro_cliente cod_credito fecha_solic_cred",
            *((n, 5, 1, date(2025, 1, 1)) for n in (1, 2, 3)),
        ),
        cuota_credito_cliente=make_records(
            INSTALMENT_COLUMNS,
            (1, 1, may, None, 100),
            (2, 1, may, may, 1000),
            (3, 1, None, may, 200),
        ),
        solicitud=make_records(
            "id_solicitud tipo nro_cliente nro_solic_credito cuotas_postergar",
            *((n, "POSTERGACION", 5, n, 1) for n in (1, 2, 3)),
        ),
    )
    assert rows_of(deferral_cash_flow(spark, tables)) == [
        (1, 0, 0, -200, 202, 402, 402),
        (1, 202605, 100, 100, 0, 0, 302),
        (1, 202606, 0, 0, 1111, 1111, 1413),
    ]


def test_arrears_streaks_span_years_and_end_at_paid_or_unbilled_month(spark):
    amounts = {202512: 1, 202601: None, 202602: 4, 202603: 8, 202605: 16, 202613: 32}
    tables = make_single_flat_tables(
        spark, [(*bill, 7) for bill in amounts.items()], [(202602, 0, 1)]
    )
    assert rows_of(arrears.fee_arrears_streaks(spark, tables)) == [
        (1, 1, 202512, 202601, 2, 1, False),
        (1, 1, 202603, 202603, 1, 8, False),
        (1, 1, 202605, 202605, 1, 16, True),
    ]


def test_payments_are_allocated_fifo_regardless_of_stated_period(spark):
    bills = [(period, 100, 7) for period in (202601, 202602, 202603, 202604)]
    payments = [(202604, 60, 1), (202604, 60, 1), (202604, -50, 2), (202603, 170, 9)]
    assert rows_of(
        arrears.fee_payment_allocation(
            spark, make_single_flat_tables(spark, bills, payments)
        )
    ) == [
        (1, 1, 202601, 100, 0, date(2026, 6, 9)),
        (1, 1, 202602, 100, 0, date(2026, 6, 9)),
        (1, 1, 202603, 30, 70, None),
        (1, 1, 202604, 0, 100, None),
    ]


def test_returning_payer_starts_new_history_interval(spark):
    payers = {202601: 7, 202604: 7, 202605: None, 202606: 7}
    bills = [(period, 1, payer) for period, payer in payers.items()]
    assert rows_of(
        arrears.flat_payer_history(
            spark, make_single_flat_tables(spark, bills, [(202604, 1, 1)])
        )
    ) == [
        (1, 1, 202601, 202604, 7, 2, 1, False),
        (1, 1, 202605, 202605, None, 1, 1, False),
        (1, 1, 202606, 202606, 7, 1, 1, True),
    ]


def test_flags_underpayments_and_fines_without_a_bill(spark):
    bills = [(period, 100, 7) for period in (202601, 202602, 202603, 202605)]
    payments = [(202601, 60, 1), (202601, 60, 1), (202602, 60, 1), (202602, 40, 2)]
    assert rows_of(
        arrears.doubtful_fee_notices(
            spark, make_single_flat_tables(spark, bills, payments)
        )
    ) == [
        (202602, 1, 1, "short_paid", 100, 60),
        (202605, 1, 1, "fined_unbilled", None, None),
    ]


def test_arrears_projection_uses_per_building_transition_rates(spark):
    # The state sequence is 0, 0, 1, 0, so P(0 -> 1) = 0.5 and P(1 -> 0) = 1.
    bills = [(period, 1, 7) for period in (202602, 202603, 202604, 202605)]
    tables = make_single_flat_tables(
        spark, bills, [(period, 1, 1) for period in (202601, 202602, 202604)]
    )
    projected = rows_of(fee_arrears_projection(spark, tables))
    assert len(projected) == 12
    assert projected[:3] == [
        (1, 1, 0.5, 0.5, 0, 14_754.5),
        (1, 2, 0.75, 0.25, 0, 7_377.25),
        (1, 3, 0.625, 0.375, 0, 11_065.875),
    ]


def test_notice_follow_up_classifies_payment_outcomes(spark):
    issue_date = date(2026, 6, 1)
    cutoff_date = date(2026, 6, 10)
    loaded_at = datetime(2026, 6, 1)
    payment_dates = {1: None, 2: date(2026, 5, 31), 3: issue_date, 4: cutoff_date}
    tables = make_tables(
        spark,
        persona=make_records("numrun", (7,)),
        gasto_comun=make_records(
            "anno_mes_pcgc id_edif nro_depto numrun_adm numrun_rpgc fecha_pago_gc",
            *((202605, 1, flat, 7, 7, cutoff_date) for flat in range(7)),
            (202604, 1, 5, 7, None, None),
        ),
        pago_gasto_comun=make_records(
            "anno_mes_pcgc id_edif nro_depto fecha_cancelacion fecha_carga",
            (202604, 1, 0, None, datetime(2026, 5, 31, 23, 59)),
            *(
                (202604, 1, flat, paid_on, loaded_at)
                for flat, paid_on in payment_dates.items()
            ),
        ),
    )
    outcomes = "paid_undated paid_before_notice paid_in_time paid_after_cutoff unpaid not_billed"
    assert rows_of(fee_notice_follow_up(spark, tables)) == [
        (202605, 1, flat, issue_date, payment_dates.get(flat), outcome)
        for flat, outcome in enumerate(outcomes.split(), 1)
    ]


def test_summaries_classify_transaction_types_differently(spark):
    names = ("Compra supermercado", "Súper Avance", "Compra con avance")
    tables = make_tables(
        spark,
        catalogo=codes("tipo_transaccion_tarjeta", *names),
        transaccion_tarjeta_cliente=make_records(
            "nro_tarjeta nro_transaccion cod_tptran_tarjeta monto_transaccion",
            *(
                (1, 1, 1, 10),
                (1, 1, 1, 10),
                (1, 2, 1, None),
                (1, 3, 2, 5),
                (1, 4, 9, 7),
            ),
        ),
    )
    assert rows_of(transaction_type_usage(spark, tables)) == [
        (1, names[0], "savances", None, None, 2, 10),
        (2, names[1], "avances", "Súper Avance", "Súper Avance en Efectivo", 1, 5),
        (3, names[2], "avances", "Avance", None, 0, 0),
    ]


@pytest.mark.parametrize(
    ("spans", "gaps"),
    [
        (
            [(1, 10), (11, 20), (12, 13), (22, 30), (50, 40), (None, 99)],
            [(1, None, 0, 2, -5), (2, 21, 21, 1, 21), (3, 31, None, 0, 0)],
        ),
        ([], [(1, None, None, 4, 36)]),
        ([(-(2**63), 0), (1, 2**63 - 1)], []),
    ],
)
def test_reports_levy_band_gaps_with_unmatched_advances(spark, spans, gaps):
    advances = [(1, n, 1, amount) for n, amount in enumerate([None, -5, 20, 21])]
    tables = make_tables(
        spark,
        catalogo=codes("tipo_transaccion_tarjeta", "Avance")
        + bands("tramo_aporte_sbif", *((*span, "1") for span in spans)),
        transaccion_tarjeta_cliente=make_records(
            "nro_tarjeta nro_transaccion cod_tptran_tarjeta monto_total_transaccion",
            *advances * 2,
        ),
    )
    assert rows_of(levy_band_gaps(spark, tables)) == gaps


def test_suggests_most_frequent_uncorrupted_spelling(spark):
    # These names are intentionally corrupted.
    corrupted = f"Pe{REPLACEMENT_CHARACTER}a"
    unmatched = f"{REPLACEMENT_CHARACTER}x"
    names = [corrupted, corrupted, "Peña", "Peña", "Peça", "Pena", "peña", unmatched]
    tables = make_tables(
        spark, persona=make_records("numrun apaterno", *enumerate(names))
    )
    assert rows_of(damaged_text_suggestions(spark, tables)) == [
        (corrupted, 2, 2, "Peña", 2),
        (unmatched, 1, 0, None, 0),
    ]


def make_doctor_tables(spark, *surnames):
    """Build tables with two visits each for doctors 1 and 2, one for 3 and three with no doctor."""
    visits = [
        (n, doctor_id, datetime(2025, 1, 1))
        for n, doctor_id in enumerate([1, 1, 2, 2, 3, *[None] * 3])
    ]
    return make_tables(
        spark,
        catalogo=codes("unidad", "Cirugía"),
        empleado=make_records(
            "id_emp numrun_emp appaterno_emp uni_id",
            *((n, n, surname, 1) for n, surname in enumerate(surnames, 1)),
        ),
        atencion=make_records("ate_id med_run fecha_atencion", *visits, visits[4]),
    )


def test_busiest_doctors_includes_ties_within_unit(spark):
    assert rows_of(busiest_doctors(spark, make_doctor_tables(spark, *"abcd"))) == [
        (2025, 1, 1, 2, 4, 1, 5, 3),
        (2025, 2, 1, 2, 4, 1, 5, 3),
    ]


def test_detects_email_collisions_for_doctors_without_phone(spark):
    tables = make_doctor_tables(spark, "Pérez", "Soto", "Flores", "Rojas")
    assert rows_of(mail_address_collisions(spark, tables)) == [
        (1, "CIre@medicocktk.cl", 2, 1),
        (3, "CIre@medicocktk.cl", 2, 2),
    ]


def test_login_collisions_are_case_insensitive_and_accent_sensitive(spark):
    tables = make_tables(
        spark,
        catalogo=codes("estado_civil", "Casado"),
        empleado=make_records(
            "id_emp pnombre_emp dvrun_emp id_estado_civil",
            *((30, "Marta", "k", 1), (20, "Marco", "K", 1)),
            *((10, "Márta", "K", 1), (5, "Marta", "K", 2)),
        ),
    )
    collisions = rows_of(login_collisions(spark, tables))
    assert collisions == [(20, "cMAR5*K", 2, 1), (30, "cMAR5*k", 2, 2)]


def test_debt_exposure_sums_overdue_amounts_across_businesses(spark):
    march, june = date(2026, 3, 1), date(2026, 6, 30)
    visit = (1, 7, 20, datetime(2026, 2, 1, 18), None)
    tables = make_tables(
        spark,
        cliente=make_records("nro_cliente numrun", (5, 7)),
        credito_cliente=make_records("nro_solic_credito nro_cliente", (1, 5), (2, 6)),
        cuota_credito_cliente=make_records(
            INSTALMENT_COLUMNS,
            *(
                (1, 1, march, june, 9),
                (1, 2, june, None, 1),
                (1, 3, date(2026, 7, 1), None, 9),
            ),
            (2, 1, march, None, 9),
        ),
        atencion=make_records(
            "ate_id pac_run costo fecha_venc_pago fecha_pago", visit, visit
        ),
        gasto_comun=make_records(
            "anno_mes_pcgc id_edif nro_depto numrun_rpgc fecha_pago_gc monto_total_gc",
            *((202602, 1, 1, 7, march, 300), (202602, 1, 2, 7, march, 9)),
            (202602, 1, 3, 8, june, None),
        ),
        pago_gasto_comun=make_records(
            "anno_mes_pcgc id_edif nro_depto", (202602, 1, 2)
        ),
    )
    assert rows_of(person_debt_exposure(spark, tables)) == [
        (7, 1, 20, 300, 321, 3, date(2026, 2, 1)),
        (8, 0, 0, 0, 0, 1, june),
    ]

"""Tests for rewards, deferrals and request files. All customers and RUNs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from cuadre.plans.loans import request_files
from cuadre.plans.loans.counter import (
    ANSWERS,
    SCHEDULE_TAIL,
    run_deferral_request,
    run_loan_counter,
    run_reward_request,
)
from cuadre.plans.loans.deferral import (
    OVERFLOWS,
    REJECTS,
    repeated_deferrals,
    run_deferral_batch,
    schedule_tail_report,
    waiver_overwrites,
)
from cuadre.plans.loans.deferral_book import APPLIED, QUARANTINE, run_deferral_book
from cuadre.plans.loans.deferral_rules import SCHEDULE, DeferralRules, ProductRule
from cuadre.plans.loans.loyalty import (
    REWARD_REQUESTS,
    REWARDS,
    LoyaltyRules,
    loan_loyalty_rewards,
    run_loyalty_requests,
)
from cuadre.plans.runs import SimulatedFailure, FaultInjectingWarehouse
from cuadre.sources.delimited import write_delimited
from cuadre.sources.tables import Tables
from cuadre.sources.warehouse import Warehouse
from tests.support import codes, count_scans, make_tables, make_records, rows_of

LAST_YEAR = date(2025, 6, 1)


def borrowers(spark, *typed_runs):
    loan_amounts = [1_000_000, 2_350_000, 3_000_001, 2_350_000]
    return make_tables(
        spark,
        catalogo=codes("tipo_cliente", "Trabajador independiente", "Dependiente"),
        cliente=make_records(
            "nro_cliente numrun dvrun cod_tipo_cliente",
            *((n, 1_000_000 + n, "k", 1 if n <= 3 else 2) for n in range(1, 6)),
        ),
        credito_cliente=make_records(
            "nro_solic_credito nro_cliente monto_solicitado fecha_otorga_cred",
            *((n, n, amount, LAST_YEAR) for n, amount in enumerate(loan_amounts, 1)),
        ),
        solicitud=make_records(
            "id_solicitud tipo run_ingresado",
            *((n, "PREMIO", typed_run) for n, typed_run in enumerate(typed_runs, 1)),
        ),
    )


def make_mortgage_tables(
    spark, *instalment_counts, due=date(2026, 2, 28), loans=1, value=100_100
):
    """Build tables with `loans` prior-year loans for customer 5 and requests to defer loan 1."""
    return make_tables(
        spark,
        catalogo=codes("credito", "Crédito hipotecario"),
        cliente=[],
        credito_cliente=make_records(
            "nro_solic_credito nro_cliente cod_credito fecha_solic_cred",
            *((n, 5, 1, LAST_YEAR) for n in range(1, loans + 1)),
        ),
        cuota_credito_cliente=make_records(
            "nro_solic_credito nro_cuota fecha_venc_cuota valor_cuota monto_pagado saldo_por_pagar",
            (1, 45, date(2030, 1, 1), 7, None, None),
            (1, 48, due, value, 40, 60),
        ),
        solicitud=make_records(
            "id_solicitud fecha_solicitud tipo nro_cliente nro_solic_credito cuotas_postergar",
            *(
                (n, datetime(2026, 1, min(n, 31)), "POSTERGACION", 5, 1, count)
                for n, count in enumerate(instalment_counts, 1)
            ),
        ),
    )


def test_rewards_are_tiered_and_sorted_by_customer_descending(spark):
    rewards = loan_loyalty_rewards(spark, borrowers(spark)).collect()
    assert [row.monto_pesos_todosuma for row in rewards] == [
        0,
        27_600,
        52_500,
        34_500,
        13_000,
    ]


def test_rewards_respect_run_date_and_rules(spark):
    flat_df = loan_loyalty_rewards(
        spark, borrowers(spark), rules=LoyaltyRules(base_rate=1, tiers=())
    )
    assert rows_of(flat_df, "monto_pesos_todosuma") == [
        (0,),
        (10,),
        (23,),
        (23,),
        (30,),
    ]
    next_year_df = loan_loyalty_rewards(
        spark, borrowers(spark), run_date=date(2027, 1, 1)
    )
    assert set(rows_of(next_year_df, "monto_pesos_todosuma")) == {(0,)}


def test_reward_requests_reject_rewarded_customers_and_are_idempotent(spark, warehouse):
    tables = borrowers(
        spark, "1.000.001-k", "1000004K", "1000004-k", "1000004-0", "soon"
    )
    flat_rules = LoyaltyRules(base_rate=1, tiers=())
    run_reward_request(
        tables, warehouse, request=0, typed_run="1000001-K", rules=flat_rules
    )
    assert run_loyalty_requests(tables, warehouse).figures == {
        "requests": 5,
        "inserted": 1,
    }
    assert run_loyalty_requests(tables, warehouse).figures == {
        "requests": 0,
        "inserted": 0,
    }

    stored_rewards = rows_of(
        warehouse.read(REWARDS), "nro_cliente", "monto_pesos_todosuma"
    )
    assert stored_rewards == [(1, 10), (4, 27_600)]
    assert [row[1] for row in rows_of(warehouse.read(REWARD_REQUESTS))] == [
        *("inserted", "already_present", "inserted", "already_present"),
        *("unknown_customer", "invalid_run"),
    ]


def test_batch_applies_one_request_per_loan_and_records_rejects(spark, warehouse):
    run_deferral_batch(make_mortgage_tables(spark, 3, 2, 1, loans=2), warehouse)
    assert rows_of(
        warehouse.read(SCHEDULE).drop("nro_solic_credito", "cod_forma_pago")
    ) == [
        (45, date(2030, 1, 1), 7, None, None, None),
        (48, date(2026, 2, 28), 100_100, date(2026, 2, 28), 100_100, 60),
        (49, date(2026, 3, 31), 100_601, None, None, None),
        (50, date(2026, 4, 30), 100_601, None, None, None),
    ]
    rejects = rows_of(warehouse.read(REJECTS), "id_solicitud", "outcome")
    assert rejects == [(1, "bad_count"), (3, "superseded")]


def test_clamped_due_date_is_treated_as_month_end_only_between_requests(spark):
    def get_due_days(*counts):
        added_df = repeated_deferrals(
            spark, make_mortgage_tables(spark, *counts, due=date(2026, 1, 30))
        )
        return [due_date.day for (due_date,) in rows_of(added_df, "fecha_venc_cuota")]

    assert get_due_days(2, 1, 1) == [28, 30, 30, 31]
    assert get_due_days(1, 2, 1) == [28, 31, 30, 31]


def test_deferrals_support_custom_products_and_rates(spark):
    rules = DeferralRules(
        products=(ProductRule("CRÉDITO", "ANY", Decimal("0.1"), most=3),)
    )
    added_df = repeated_deferrals(
        spark, make_mortgage_tables(spark, 3, 4, 1), rules=rules
    )
    assert rows_of(added_df, "valor_cuota") == [(110_110,)] * 3 + [(121_121,)]
    with pytest.raises(ValueError, match="four decimals"):
        ProductRule("X", "X", Decimal("0.00001"))


def test_thousands_of_requests_for_one_loan(spark, as_if_large):
    added_rows = rows_of(
        repeated_deferrals(spark, make_mortgage_tables(spark, 2, *[1] * 5_998))
    )
    assert [row[1] for row in added_rows] == list(range(49, 6_049))
    assert added_rows[-1][3:] == (date(2526, 2, 28), 100_601)


def test_deferral_book_applies_requests_exactly_once_across_failures_and_reruns(
    spark, warehouse
):
    tables = make_mortgage_tables(spark, 2, 0, 2, loans=2)
    run_deferral_book(tables, warehouse, made_before=date(2026, 1, 2))
    after_first_run = rows_of(warehouse.read(SCHEDULE))
    with pytest.raises(SimulatedFailure):
        run_deferral_book(tables, FaultInjectingWarehouse(warehouse, QUARANTINE))
    assert rows_of(warehouse.read(SCHEDULE)) == after_first_run

    for expected_count in (1, 0):
        metrics = run_deferral_book(tables, warehouse).figures
        assert metrics == {
            "applied": expected_count,
            "refused": expected_count,
            "overflowed": 0,
        }
    assert rows_of(warehouse.read(APPLIED), "id_solicitud") == [(1,), (3,)]
    assert rows_of(
        warehouse.read(SCHEDULE), "nro_cuota", "valor_cuota", "monto_pagado"
    ) == [
        (45, 7, None),
        (48, 100_100, 100_100),
        (49, 100_601, None),
        (50, 100_601, 100_601),
        (51, 101_104, None),
        (52, 101_104, None),
    ]


def test_deferral_batch_and_book_cannot_overwrite_each_other(
    spark, warehouse, tmp_path
):
    tables = make_mortgage_tables(spark, 1)
    book_warehouse = Warehouse(spark, tmp_path / "other")
    run_deferral_batch(tables, warehouse)
    with pytest.raises(ValueError, match="no log"):
        run_deferral_book(tables, warehouse)
    run_deferral_book(tables, book_warehouse)
    with pytest.raises(ValueError, match="deferral book"):
        run_deferral_batch(tables, book_warehouse)


def test_single_request_returns_updated_schedule_tail(spark, warehouse):
    result = run_deferral_request(
        make_mortgage_tables(spark),
        warehouse,
        request=1,
        customer=5,
        loan=1,
        instalments=1,
    )
    tail = result.tables[SCHEDULE_TAIL].collect()
    assert [(row.nro_cuota, row.valor_cuota) for row in tail] == [
        (48, 100_100),
        (49, 100_100),
    ]


def test_individual_requests_match_batch_responses_and_schedule(spark, warehouse):
    instalment_counts = (2, 3, 1)
    batch_warehouse = Warehouse(spark)
    tables = make_mortgage_tables(spark, *instalment_counts, loans=2)
    individual_results = [
        run_deferral_request(
            tables, warehouse, request=n, customer=5, loan=1, instalments=count
        )
        for n, count in enumerate(instalment_counts, 1)
    ]
    assert [result.published for result in individual_results] == [True, False, True]
    assert individual_results[1].refusals == (
        "request 2 is refused: bad_count (-20002)",
    )
    expected = [
        (1, "POSTERGACION", "accepted", False, None, 5, 100_601, 50, date(2026, 4, 30)),
        (2, "POSTERGACION", "bad_count", True, -20002, None, None, None, None),
        (3, "POSTERGACION", "accepted", False, None, 5, 100_601, 51, date(2026, 5, 31)),
    ]
    assert [
        rows_of(result.tables[ANSWERS])[0] for result in individual_results
    ] == expected
    assert (
        rows_of(run_loan_counter(tables, batch_warehouse).tables[ANSWERS]) == expected
    )
    assert rows_of(warehouse.read(SCHEDULE)) == rows_of(batch_warehouse.read(SCHEDULE))


@pytest.mark.parametrize(
    ("value", "named"), [(9_150_000_000_000_000_000, [(2, 1), (3, 1)]), (None, [])]
)
def test_deferral_overflows_are_counted_and_reported_but_null_amounts_are_not(
    spark, warehouse, tmp_path, value, named
):
    def read_overflows(output_warehouse):
        return rows_of(output_warehouse.read_or_empty(OVERFLOWS, "id_solicitud bigint"))

    tables = make_mortgage_tables(spark, 2, 2, 1, value=value)
    added_df = repeated_deferrals(spark, tables, tmp_path / "replay")
    assert (added_df.count(), added_df.dropna().count()) == (5, 2 if value else 0)
    assert read_overflows(Warehouse(spark, tmp_path / "replay")) == named

    runs = [
        run_deferral_book(tables, warehouse, made_before=date(2026, 1, day))
        for day in (3, 4)
    ]
    assert sum(run.figures["overflowed"] for run in runs) == len(named)
    assert read_overflows(warehouse) == named


def test_waiver_forgives_balance_and_overwrites_payment(spark):
    assert rows_of(
        waiver_overwrites(spark, make_mortgage_tables(spark, 3, 1, loans=2))
    ) == [(1, 48, 2, 100_060, None, 40)]
    assert (
        rows_of(waiver_overwrites(spark, make_mortgage_tables(spark, 1, loans=1))) == []
    )


@pytest.mark.parametrize("query", [schedule_tail_report, waiver_overwrites])
def test_report_on_large_tables_scans_schedule_at_most_twice(
    spark, awkward, as_if_large, query
):
    tables, get_scan_count = count_scans(Tables(spark, awkward), SCHEDULE)
    assert query(spark, tables).collect()
    assert 1 <= get_scan_count() <= 2


def test_request_load_is_idempotent_and_quarantines_incomplete_rows(
    spark, warehouse, tmp_path
):
    requests_df = make_mortgage_tables(spark, 1, None)["solicitud"]
    input_path = str(tmp_path / "delivery")
    write_delimited(requests_df.union(requests_df), input_path)
    for expected_count in (1, 0):
        result = request_files.run_request_load(warehouse, delivery=input_path)
        assert result.figures == {"loaded": expected_count, "set_aside": expected_count}
    assert rows_of(warehouse.read(request_files.REQUESTS)) == rows_of(requests_df)[:1]
    assert rows_of(warehouse.read(request_files.QUARANTINE)) == rows_of(requests_df)[1:]

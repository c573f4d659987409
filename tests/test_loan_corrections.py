"""Tests for reward removal, mistyped RUNs and effective rates. All customers are synthetic."""

import math
import random
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from cuadre.cli import main
from cuadre.functions.rates import annual_factor
from cuadre.operators.slips import match_within_one_edit
from cuadre.plans.loans.counter import ANSWERS, run_reward_request
from cuadre.plans.loans.effective_rates import loan_effective_rates
from cuadre.plans.loans.loyalty import REWARDS, LoyaltyRules, run_loyalty_rewards
from cuadre.plans.loans.mistyped import mistyped_run_matches
from cuadre.plans.loans.regrant import REMOVED_REWARDS, run_reward_removal
from cuadre.plans.published import rewards_report
from cuadre.plans.runs import SimulatedFailure, FaultInjectingWarehouse
from cuadre.sources.scratch import literal_frame
from tests.support import codes, make_tables, make_records, rows_of
from tests.test_loans import borrowers


def rewards(warehouse) -> list[tuple]:
    rows = rewards_report(warehouse).collect()
    return [(row.nro_cliente, row.monto_pesos_todosuma) for row in rows]


def classify_typo_reference(typed: str, known: str) -> str | None:
    def get_deletion_variants(code: str) -> set[str]:
        return {code[:n] + code[n + 1 :] for n in range(len(code))}

    transpositions = {
        typed[:n] + typed[n : n + 2][::-1] + typed[n + 2 :] for n in range(len(typed))
    }
    checks = {
        "none": typed == known,
        "extra": known in get_deletion_variants(typed),
        "missing": typed in get_deletion_variants(known),
        "replaced": len(typed) == len(known)
        and sum(map(str.__ne__, typed, known)) == 1,
        "swapped": known in transpositions,
    }
    return next((typo_type for typo_type, is_match in checks.items() if is_match), None)


def test_removed_reward_can_be_granted_again_on_request(spark, warehouse, capsys):
    tables = borrowers(spark)
    assert run_reward_removal(warehouse, customers=[1]).figures == {"removed": 0}
    run_loyalty_rewards(tables, warehouse, rules=LoyaltyRules(base_rate=1, tiers=()))
    assert not run_reward_request(
        tables, warehouse, request=1, typed_run="1000001K"
    ).published

    removal_args = ["run", "reward_removal", "--output", warehouse.root.path]
    assert main([*removal_args, "--customers", "[1, 1, 3, 99]"]) == 0
    assert '"removed": 2' in capsys.readouterr().out
    result = run_reward_request(tables, warehouse, request=2, typed_run="1000001K")
    assert rows_of(result.tables[ANSWERS], "outcome", "amount") == [
        ("inserted", 13_000)
    ]
    assert rewards(warehouse) == [(5, 0), (4, 23), (2, 23), (1, 13_000)]
    assert rows_of(warehouse.read(REMOVED_REWARDS), "monto_pesos_todosuma") == [
        (10,),
        (30,),
    ]


def test_reward_removal_is_atomic_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    tables = borrowers(spark)
    sparse_ids_df = tables["cliente"].withColumn(
        "nro_cliente", F.col("nro_cliente") * 1_000_000
    )
    run_loyalty_rewards(tables.replacing(cliente=sparse_ids_df), warehouse)
    rewards_before = rewards(warehouse)
    files_before = set(warehouse.read(REWARDS).inputFiles())
    removals_df = literal_frame(
        spark, [(2_000_000,), (3_000_001,), (None,)], "nro_cliente int"
    )

    run_reward_removal(warehouse, customers=[1_000_001])
    with pytest.raises(SimulatedFailure):
        run_reward_removal(
            FaultInjectingWarehouse(warehouse, REMOVED_REWARDS), customers=removals_df
        )
    assert set(warehouse.read(REWARDS).inputFiles()) == files_before

    run_reward_removal(warehouse, customers=removals_df)
    assert rewards(warehouse) == [row for row in rewards_before if row[0] != 2_000_000]
    assert set(warehouse.read(REWARDS).inputFiles()) < files_before


def test_match_within_one_edit_agrees_with_brute_force(spark, as_if_large):
    short_codes = [
        "".join(code) for length in range(5) for code in product("1:😀", repeat=length)
    ]
    long_codes = ["7" * 63, "7" * 64, "7" * 80 + "12", "7" * 80 + "21", "7" * 81 + "12"]
    typed_rows = [
        *enumerate([*short_codes, *long_codes, *short_codes[:9], "9" * 50_000, None])
    ]
    known_rows = [*enumerate([*short_codes[::2], *long_codes[1:3], "11", None])]
    matches_df = match_within_one_edit(
        literal_frame(spark, typed_rows, "typed int, code string"),
        literal_frame(spark, known_rows, "known int, code string"),
    )
    pairs = product(typed_rows[:-2], known_rows[:-1])
    classified_pairs = [
        (i, j, classify_typo_reference(a, b)) for (i, a), (j, b) in pairs
    ]
    assert rows_of(matches_df) == [pair for pair in classified_pairs if pair[2]]


def test_rejected_requests_are_matched_to_candidate_customers(spark):
    typed_runs = [
        "1000001-k",
        "1.000.010-k",
        "1000009K",
        "000001000002k",
        "1000003",
        "1000004-kk",
        None,
    ]
    assert rows_of(mistyped_run_matches(spark, borrowers(spark, *typed_runs))) == [
        (2, 1, "swapped", 1),
        *((3, customer, "replaced", 5) for customer in range(1, 6)),
        *((4, n, "none" if n == 2 else "replaced", 5) for n in range(1, 6)),
        (5, 3, "missing", 1),
        (6, 4, "extra", 1),
    ]


def test_annual_factor_discounts_payments_to_principal(spark):
    rng, loans = random.Random(1), []
    for _ in range(500):
        days = [int(10 ** rng.uniform(0, 6)) for _ in range(rng.randint(1, 30))]
        payments = [(day / 365, float(int(10 ** rng.uniform(0, 18)))) for day in days]
        loans.append((int(10 ** rng.uniform(0, 18)), payments))
    schema = "amount bigint, payments array<struct<years: double, value: double>>"
    factor_col = annual_factor(F.col("amount"), F.col("payments"))

    def present_value(payments: list, log_rate: float) -> float:
        return sum(
            value * math.exp(min(-log_rate * years, 600)) for years, value in payments
        )

    results = spark.createDataFrame(loans, schema).select("*", factor_col).collect()
    assert sum(factor is not None for *_, factor in results) > 100
    for amount, payments, factor in results:
        mid, delta = (
            (0, math.log(1e100)) if factor is None else (math.log(factor), 1e-9)
        )
        has_root = (
            present_value(payments, mid - delta)
            >= amount
            >= present_value(payments, mid + delta)
        )
        assert has_root == (factor is not None)


def test_effective_rates_match_manual_calculation(spark):
    grant_date = date(2025, 1, 1)
    after_one_year = date(2026, 1, 1)
    after_two_years = date(2027, 1, 1)
    tables = make_tables(
        spark,
        catalogo=codes("credito", "Consumo"),
        credito_cliente=make_records(
            "nro_solic_credito nro_cliente monto_solicitado cod_credito fecha_solic_cred "
            "fecha_otorga_cred",
            *((n, min(n, 3), 1000, 1, grant_date, grant_date) for n in range(1, 8)),
        ),
        cuota_credito_cliente=make_records(
            "nro_solic_credito nro_cuota fecha_venc_cuota valor_cuota",
            *(
                (1, 1, after_one_year, 100),
                (1, 2, after_two_years, 1100),
                (2, 1, after_one_year, 1000),
            ),
            *(
                (3, 1, after_one_year, 1200),
                (4, 1, grant_date, 0),
                (4, 2, after_one_year, 1200),
            ),
            *(
                (5, 1, after_one_year, -1),
                (5, 2, after_one_year, 2000),
                (6, 1, after_one_year, 0),
            ),
        ),
        solicitud=make_records(
            "id_solicitud tipo nro_cliente nro_solic_credito cuotas_postergar",
            *((n, "POSTERGACION", n, n, 1) for n in (2, 3)),
        ),
    )
    regular, surcharged, waived, *invalid = rows_of(loan_effective_rates(spark, tables))
    assert regular == pytest.approx((1, 2, 0, 1.1, 1.1))
    assert surcharged[:4] == pytest.approx((2, 1, 1, 1.0))
    assert 1000 / surcharged[4] + 1010 / surcharged[4] ** (396 / 365) == pytest.approx(
        1000
    )
    assert waived == pytest.approx((3, 1, 1, 1.2, 1.212 ** (365 / 396)))
    assert invalid == [
        (n, count, 0, None, None) for n, count in [(4, 2), (5, 2), (6, 1), (7, 0)]
    ]

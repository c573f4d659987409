"""Tests for card reports and audits on small synthetic datasets with hand-computed results."""

from datetime import date, datetime

import pytest

from cuadre.functions.text import REPLACEMENT_CHARACTER
from cuadre.plans.buildings.arrears import building_collection_rates
from cuadre.plans.cards import ledger, levy_reports, points, points_reports
from cuadre.plans.clinic.reports import clinic_lateness_rollup
from cuadre.plans.loans.deferral import deferral_offers
from cuadre.plans.people.duplicates import duplicate_person_clusters
from cuadre.plans.people.registers import register_conflicts
from cuadre.plans.quality.checks import orphan_references, source_tables_check
from cuadre.sources.schemas import TABLES
from tests.support import bands, codes, make_tables, make_records, rows_of
from tests.test_loans import make_mortgage_tables
from tests.test_worked_examples import make_single_flat_tables

PURCHASE = 1
ADVANCE = 2
ADVANCE_ON_PURCHASE = 3
UNLISTED = 9
MAY = datetime(2025, 5, 5)
JUNE = datetime(2025, 6, 4)
NEXT_MAY = datetime(2026, 5, 5)
# Columns: card, transaction number, date, load time, type and amount. Card 1 belongs to a pensioner
# and card 2 to an employed customer; card 3 has no holder and card 4 is not in the card table.
TRANSACTIONS = [
    *[(1, 1, MAY, MAY, PURCHASE, 450_000)] * 2,
    (1, 2, MAY, NEXT_MAY, ADVANCE, 100_000),
    (1, 3, NEXT_MAY, NEXT_MAY, ADVANCE, 950_000),
    (2, 1, MAY, JUNE, ADVANCE, 200_000),
    (2, 2, JUNE, JUNE, ADVANCE_ON_PURCHASE, 300_000),
    (2, 3, JUNE, JUNE, UNLISTED, -1),
    (3, 1, JUNE, JUNE, ADVANCE, None),
    (4, 1, None, JUNE, PURCHASE, 7),
]
CARD_REPORTS = {
    ledger.late_arrival_profile: [
        (202505, 3, 2, 300_000, 365, 365),
        (202506, 3, 0, 0, 0, 0),
        (202605, 1, 0, 0, 0, 0),
    ],
    levy_reports.levy_band_violations: [
        (1, 3, 950_000, "no_band", 0, None),
        (2, 1, 200_000, "several_bands", 2, 1),
        (3, 1, None, "null_amount", 0, None),
    ],
    levy_reports.levy_band_usage: [
        (1, "overlapping", 3, 3, 300_000),
        (2, "overlapping", 2, 1, 300_000),
        (3, "inverted", 0, 0, 0),
    ],
    levy_reports.levy_history_report: [
        (1, "052025", 2, 6_000, 6_000, None),
        (2, "062025", 1, 9_000, 15_000, None),
        (3, "052026", 1, 0, 0, 6_000),
    ],
    levy_reports.levy_rule_comparison: [
        (202505, 2, 6_000, 0, 0, 1, 4_000, 1, 2_000),
        (202506, 1, 9_000, 1, 9_000, 0, 0, 0, 0),
        (202605, 1, 0, 0, 0, 1, 0, 0, 0),
    ],
    points.card_points_late_refresh: [(100, 1, 2, 4 * 250, 5 * 550)],
    points_reports.points_running_balance: [
        (1, 1, 100, 1_000, 1_000, 550_000),
        (1, 2, 100, 250, 1_250, 550_000),
        (1, 3, 100, 2_250, 3_500, 950_000),
        (2, 1, 200, 500, 500, 499_999),
        (2, 2, 200, 750, 1_250, 499_999),
        (2, 3, 200, -250, 1_000, 499_999),
    ],
    points_reports.points_top_earners: [
        (202505, 1, 1, 100, 1_250, 2),
        (202505, 2, 1, 200, 500, 1),
        (202506, 2, 1, 200, 500, 2),
        (202605, 1, 1, 100, 2_250, 1),
    ],
    points_reports.points_count_reconciliation: [
        (0, 1, 0, 1, 0, 0, 0, 0, 7),
        (202505, 4, 1, 0, 0, 0, 0, 3, 0),
        (202506, 3, 0, 0, 1, 1, 0, 1, -1),
        (202605, 1, 0, 0, 0, 0, 0, 1, 0),
    ],
    points_reports.customer_year_statement: [
        (1, 250_000, 2_400, 550_000, 2_750, 2_000),
        (2, 0, 0, 499_999, 1_250, 13_000),
    ],
}


@pytest.fixture(scope="module")
def bank(spark):
    rows_by_table = {
        "catalogo": codes("tipo_cliente", "Pensionado", "Dependiente")
        + codes("tipo_transaccion_tarjeta", "Compra", "Avance", "Avance en compra")
        + bands(
            "tramo_aporte_sbif", (0, 200_000, "2"), (200_000, 900_000, "3"), (9, 1, "1")
        ),
        "cliente": make_records(
            "nro_cliente numrun cod_tipo_cliente pnombre appaterno",
            (1, 100, 1, " josé", f"Mu{REPLACEMENT_CHARACTER}oz"),
            (2, 200, 2, "  ", None),
        ),
        "persona": make_records(
            "numrun pnombre apaterno", (100, "JOSE", "Muñoz"), (200, "Ana", "Paz")
        ),
        "credito_cliente": make_records(
            "nro_solic_credito nro_cliente monto_solicitado fecha_otorga_cred",
            (1, 1, 250_000, MAY.date()),
        ),
        "tarjeta_cliente": make_records(
            "nro_tarjeta numrun", (1, 100), (2, 200), (3, None)
        ),
        "transaccion_tarjeta_cliente": make_records(
            "nro_tarjeta nro_transaccion fecha_transaccion fecha_carga cod_tptran_tarjeta "
            "monto_transaccion monto_total_transaccion",
            *((*row, row[-1]) for row in TRANSACTIONS),
        ),
    }
    return make_tables(spark, **dict.fromkeys(TABLES, ()) | rows_by_table)


@pytest.mark.parametrize("query", CARD_REPORTS)
def test_card_reports(spark, bank, query):
    assert rows_of(query(spark, bank)) == CARD_REPORTS[query]


def test_tier_migration_tracks_pensioner_upgrades(spark, bank):
    transitions = rows_of(points_reports.points_tier_migration(spark, bank))
    assert len(transitions) == 32
    assert [row for row in transitions if row[3]] == [
        (2025, 0, 1, 1, 550_000),
        (2026, 1, 3, 1, 400_000),
    ]


def test_register_conflicts_ignore_formatting_and_missing_values(spark, bank):
    conflict = (100, "paternal", f"Mu{REPLACEMENT_CHARACTER}oz", None, "Muñoz")
    assert rows_of(register_conflicts(spark, bank)) == [conflict]


def test_profiles_columns_and_detects_orphan_references(spark, bank):
    profile = {row[:2]: row[2:] for row in rows_of(source_tables_check(spark, bank))}
    assert profile["cliente", "pnombre"] == (2, 0, 1, 0, 5)
    assert profile["cliente", "appaterno"] == (2, 1, 0, 1, 5)
    assert profile["transaccion_tarjeta_cliente", "fecha_transaccion"] == (
        9,
        1,
        None,
        None,
        None,
    )
    assert profile["empleado", "dvrun_emp"] == (0, 0, 0, 0, 0)
    assert [
        row[1:] for row in rows_of(orphan_references(spark, bank)) if any(row[3:])
    ] == [
        ("cod_credito", 1, 1, 0, 0),
        ("numrun", 3, 1, 0, 0),
        ("cod_tptran_tarjeta", 8, 0, 1, 1),
        ("nro_tarjeta", 8, 0, 1, 1),
    ]


def test_mortgage_deferral_offers_one_free_or_two_surcharged_instalments(spark):
    assert rows_of(deferral_offers(spark, make_mortgage_tables(spark, loans=2))) == [
        (1, 1, 48, 100_100, 0, date(2026, 3, 31), True),
        (1, 2, 48, 100_601, 1_002, date(2026, 4, 30), True),
    ]


def test_lateness_rollup_aggregates_all_grouping_levels(spark):
    visits = make_records(
        "ate_id esp_id fecha_venc_pago fecha_pago",
        *[(1, 1, MAY, JUNE)] * 2,
        *((2, 1, MAY, MAY.replace(hour=23)), (3, 1, JUNE, None), (4, 9, MAY, JUNE)),
    )
    tables = make_tables(
        spark, catalogo=codes("especialidad", "Fisiatría"), atencion=visits
    )
    may = (2, 1, 0, 30, 30.0)
    june = (1, 0, 1, 0, None)
    total = (3, 1, 1, 30, 30.0)
    assert rows_of(clinic_lateness_rollup(spark, tables)) == [
        *(
            ("month", 0, 202505, *may),
            ("month", 0, 202506, *june),
            ("specialty", 1, 0, *total),
        ),
        *(("specialty_month", 1, 202505, *may), ("specialty_month", 1, 202506, *june)),
        ("total", 0, 0, *total),
    ]


def test_building_shortfall_accumulates_across_periods(spark):
    bills = [(202601, 100, 1), (202602, 200, 1), (202603, None, 1)]
    payments = [(202601, 60, 1), (202601, 60, 1), (202601, -10, 2), (202604, 5, 3)]
    assert rows_of(
        building_collection_rates(
            spark, make_single_flat_tables(spark, bills, payments)
        )
    ) == [
        (1, 202601, 1, 1, 100, 50, 0.5, 50),
        (1, 202602, 1, 0, 200, 0, 0.0, 250),
        (1, 202603, 1, 0, 0, 0, None, 250),
    ]


def test_clusters_people_transitively_across_single_field_differences(spark):
    birth_date = date(1980, 1, 1)
    people = make_records(
        "numrun pnombre snombre apaterno amaterno fecha_nacimiento",
        (3, "Ana", "Luz", "Peña", "Soto", birth_date),
        (2, " ANA", "Luz", "Pena", "Sato", birth_date),
        (1, "Ana", "Luz", "Peña", "Sato", None),
        (4, "Ana", None, "Peña", "Vera", birth_date),
    )
    clusters_df = duplicate_person_clusters(spark, make_tables(spark, persona=people))
    assert rows_of(clusters_df) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)]

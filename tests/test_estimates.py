"""Check sketches and the audit sample against exact results, within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from cuadre.plans.cards import estimates
from cuadre.plans.cards.levy_reports import levy_audit_sample
from cuadre.plans.cards.transactions import TRANSACTIONS
from cuadre.plans.clinic.reports import approx_rolling_patients
from cuadre.sources.tables import Tables
from tests.support import LARGE_DATA_CONF, rows_of, settings, fetch_sorted_sql_rows

DATED_TRANSACTIONS_CTE = """
    WITH dated AS (
        SELECT t.*, year(fecha_transaccion) AS y, month(fecha_transaccion) AS m,
               upper(nombre) LIKE '%AVANCE%' AS is_advance
        FROM transaccion_tarjeta_cliente t
        LEFT JOIN catalogo ON tabla = 'tipo_transaccion_tarjeta' AND codigo = cod_tptran_tarjeta
        WHERE fecha_transaccion IS NOT NULL
    )
"""


@pytest.fixture(params=["sample", "awkward"])
def folder(request, samples, awkward):
    return awkward if request.param == "awkward" else samples / "sf0.1"


def assert_distinct_counts(actual, expected, exact_columns):
    assert [row[:exact_columns] for row in actual] == [
        row[:exact_columns] for row in expected
    ]
    for row, expected_row in zip(actual, expected):
        for estimate, exact_count in zip(
            row[exact_columns:], expected_row[exact_columns:]
        ):
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)
            assert (estimate == 0) == (exact_count == 0)


@pytest.mark.parametrize("size", [{}, LARGE_DATA_CONF], ids=["small", "large"])
def test_active_customers(spark, folder, size):
    exact_sql = f"""{DATED_TRANSACTIONS_CTE}
        SELECT y, coalesce(m, 0), count(*), count(DISTINCT numrun),
               count(DISTINCT numrun) FILTER (is_advance)
        FROM dated JOIN tarjeta_cliente USING (nro_tarjeta) JOIN cliente USING (numrun)
        GROUP BY y, ROLLUP (m)"""
    with settings(spark, size):
        actual = rows_of(estimates.approx_active_customers(spark, folder))
    assert_distinct_counts(
        actual, fetch_sorted_sql_rows(exact_sql, folder), exact_columns=3
    )


def test_rolling_patients(spark, folder):
    exact_sql = """
        WITH seen AS (
            SELECT esp_id, date_trunc('month', fecha_atencion) AS start, pac_run
            FROM atencion JOIN catalogo ON tabla = 'especialidad' AND codigo = esp_id
            WHERE pac_run IS NOT NULL
        )
        SELECT m.esp_id, strftime(m.start, '%Y%m')::INT,
               count(DISTINCT pac_run) FILTER (s.start = m.start), count(DISTINCT pac_run)
        FROM (SELECT DISTINCT esp_id, start FROM seen) m
        JOIN seen s
          ON s.esp_id = m.esp_id AND s.start BETWEEN m.start - INTERVAL 11 MONTH AND m.start
        GROUP BY 1, 2"""
    actual = rows_of(approx_rolling_patients(spark, folder))
    assert_distinct_counts(
        actual, fetch_sorted_sql_rows(exact_sql, folder), exact_columns=2
    )


def test_advance_quantiles(spark, folder):
    exact_sql = f"""{DATED_TRANSACTIONS_CTE}
        SELECT y, cod_tptran_tarjeta, list_sort(list(monto_total_transaccion))
        FROM dated WHERE is_advance AND monto_total_transaccion IS NOT NULL GROUP BY 1, 2"""
    groups = {
        (year, txn_type): amounts
        for year, txn_type, amounts in fetch_sorted_sql_rows(exact_sql, folder)
    }
    actual = rows_of(estimates.approx_advance_quantiles(spark, folder))
    percentiles = (10, 25, 50, 75, 90, 99)
    assert [row[:3] for row in actual] == [
        (*group, pct) for group in groups for pct in percentiles
    ]
    for year, txn_type, pct, count, amount in actual:
        amounts = groups[year, txn_type]
        assert count == len(amounts)
        assert amount in amounts
        assert bisect_left(amounts, amount) <= (pct / 100 + 0.002) * count + 1
        assert bisect_right(amounts, amount) >= (pct / 100 - 0.002) * count - 1


def test_heavy_hitter_cards(spark, folder):
    exact_sql = f"""{DATED_TRANSACTIONS_CTE}
        SELECT y * 100 + m, nro_tarjeta, (sum(count(*)) OVER (PARTITION BY y, m))::BIGINT, count(*)
        FROM dated GROUP BY y, m, nro_tarjeta"""
    approx_counts = {
        row[:3]: row[3] for row in rows_of(estimates.approx_heavy_cards(spark, folder))
    }
    for month, card, month_total, exact_count in fetch_sorted_sql_rows(
        exact_sql, folder
    ):
        estimate = approx_counts.pop((month, card, month_total), None)
        if estimate is None:
            assert exact_count < 0.002 * month_total
        else:
            assert exact_count >= 0.001 * month_total >= abs(estimate - exact_count)
    assert not approx_counts


def test_audit_sample_is_unbiased_weighted_and_deterministic(spark, folder):
    exact_sql = f"""{DATED_TRANSACTIONS_CTE}
        SELECT nro_tarjeta, nro_transaccion, y * 100 + m, cod_tptran_tarjeta,
               monto_total_transaccion, count(*) OVER stratum,
               ntile(2) OVER (stratum ORDER BY fecha_transaccion) = 1,
               ntile(2) OVER (stratum ORDER BY nro_tarjeta, nro_transaccion) = 1
        FROM (SELECT DISTINCT * FROM dated WHERE is_advance)
        WINDOW stratum AS (PARTITION BY y, m, cod_tptran_tarjeta)"""
    lower_half_flags = {
        row[:6]: row[6:] for row in fetch_sorted_sql_rows(exact_sql, folder)
    }
    sample = rows_of(levy_audit_sample(spark, folder))

    assert len(set(sample)) == len(sample)
    assert Counter(row[2:4] for row in sample) == {
        row[2:4]: min(row[5], 25) for row in lower_half_flags
    }
    assert sum(row[6] for row in sample) == pytest.approx(len(lower_half_flags))
    large_strata_flags = [lower_half_flags[row[:6]] for row in sample if row[5] >= 100]
    for in_lower_half in zip(*large_strata_flags):
        assert 0.43 <= sum(in_lower_half) / len(in_lower_half) <= 0.57

    tables = Tables(spark, folder)
    repartitioned = tables.replacing(
        **{TRANSACTIONS: tables[TRANSACTIONS].repartition(5)}
    )
    assert rows_of(levy_audit_sample(spark, repartitioned)) == sample

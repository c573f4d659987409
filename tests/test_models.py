"""Tests that the models beat simple baselines on held-out rows and have no target leakage."""

import math
import re
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cuadre.models.anomalies import unusual_advance_scores
from cuadre.models.forecast import advance_volume_forecast
from cuadre.models.payment_risk import (
    fee_nonpayment_model,
    late_payment_model,
    loan_default_model,
)
from cuadre.models.segments import card_customer_segments
from cuadre.plans.cards.transactions import TRANSACTIONS
from cuadre.sources.tables import Tables
from tests.support import (
    codes,
    make_tables,
    make_records,
    rows_of,
    settings,
    fetch_sorted_sql_rows,
    write_tables,
)

# Per classifier: SQL for (is_training, key..., label) and minimum relative Brier score improvement.
CLASSIFIERS = {
    late_payment_model: (
        """SELECT DISTINCT year(fecha_venc_pago) < 2026, ate_id,
                  coalesce(fecha_pago::DATE > fecha_venc_pago::DATE, true)
           FROM atencion WHERE year(fecha_venc_pago) <= 2026""",
        0.03,
    ),
    loan_default_model: (
        """SELECT fecha_otorga_cred < DATE '2025-07-01', nro_solic_credito,
                  count(*) FILTER (nro_cuota IN (4, 5, 6) AND (
                      fecha_pago_cuota IS NULL OR fecha_pago_cuota - fecha_venc_cuota > 30)) > 0
           FROM credito_cliente JOIN cuota_credito_cliente USING (nro_solic_credito)
           WHERE fecha_otorga_cred IS NOT NULL
           GROUP BY 1, 2 HAVING bool_or(nro_cuota = 6 AND fecha_venc_cuota < DATE '2026-12-01')""",
        0.05,
    ),
    fee_nonpayment_model: (
        """SELECT anno_mes_pcgc <= 202512, anno_mes_pcgc, id_edif, nro_depto, count(fecha_carga) = 0
           FROM gasto_comun LEFT JOIN pago_gasto_comun USING (anno_mes_pcgc, id_edif, nro_depto)
           WHERE anno_mes_pcgc BETWEEN 202501 AND 202512 OR anno_mes_pcgc BETWEEN 202601 AND 202606
           GROUP BY 1, 2, 3, 4""",
        0.10,
    ),
}
TYPED_TRANSACTIONS_CTE = """
    WITH typed AS (
        SELECT DISTINCT t.*, coalesce(upper(nombre) LIKE '%AVANCE%', false) AS is_advance
        FROM transaccion_tarjeta_cliente t
        JOIN catalogo ON tabla = 'tipo_transaccion_tarjeta' AND codigo = cod_tptran_tarjeta
    )
"""


def collect_last_column(df) -> list:
    return [row[-1] for row in rows_of(df)]


def get_predictions_and_training_labels(
    model, spark, data_dir
) -> tuple[list[tuple], list[bool]]:
    """Check the predictions' keys and labels, then return the predictions and training labels."""
    labelled = fetch_sorted_sql_rows(CLASSIFIERS[model][0], data_dir)
    predictions = rows_of(model(spark, data_dir))
    assert [row[:-1] for row in predictions] == [
        row[1:] for row in labelled if not row[0]
    ]
    assert all(0 <= row[-1] <= 1 for row in predictions)
    return predictions, [row[-1] for row in labelled if row[0]]


@pytest.mark.parametrize("model", CLASSIFIERS)
def test_classifiers_beat_base_rate_baseline(spark, samples, model):
    predictions, train_labels = get_predictions_and_training_labels(
        model, spark, samples / "sf0.01"
    )
    labels, probabilities = np.array([row[-2:] for row in predictions]).T
    error, baseline = (
        np.mean((p - labels) ** 2) for p in (probabilities, np.mean(train_labels))
    )
    assert error <= (1 - CLASSIFIERS[model][1]) * baseline


@pytest.mark.parametrize("model", CLASSIFIERS)
def test_classifiers_score_all_edge_case_rows(spark, awkward, model):
    predictions, _ = get_predictions_and_training_labels(model, spark, awkward)
    assert predictions


@pytest.mark.parametrize(
    ("model", "table", "column", "held_out"),
    [
        (
            late_payment_model,
            "atencion",
            "fecha_pago",
            "fecha_venc_pago >= DATE '2026-01-01'",
        ),
        (
            fee_nonpayment_model,
            "pago_gasto_comun",
            "nro_depto",
            "anno_mes_pcgc = 202606",
        ),
        (
            advance_volume_forecast,
            TRANSACTIONS,
            "cod_tptran_tarjeta",
            "fecha_transaccion >= DATE '2026-10-01'",
        ),
    ],
)
def test_masking_held_out_outcomes_does_not_change_predictions(
    spark, samples, model, table, column, held_out
):
    tables = Tables(spark, samples / "sf0.001")
    masked_df = tables[table].withColumn(
        column, F.expr(f"if({held_out}, NULL, {column})")
    )
    before = rows_of(model(spark, tables))
    after = rows_of(model(spark, tables.replacing(**{table: masked_df})))
    assert [row[-2] for row in after] != [row[-2] for row in before]
    assert [row[-1] for row in after] == [row[-1] for row in before]


def test_later_instalments_do_not_leak_into_default_probabilities(spark, samples):
    tables = Tables(spark, samples / "sf0.001")
    held_out = "nro_cuota > 3 AND fecha_otorga_cred >= DATE '2025-07-01'"
    masked_df = (
        tables["cuota_credito_cliente"]
        .join(tables["credito_cliente"], "nro_solic_credito")
        .withColumn(
            "fecha_pago_cuota", F.expr(f"if({held_out}, NULL, fecha_pago_cuota)")
        )
        .withColumn("saldo_por_pagar", F.expr(f"if({held_out}, 1, saldo_por_pagar)"))
    )
    scored_df = loan_default_model(
        spark, tables.replacing(cuota_credito_cliente=masked_df)
    )
    assert collect_last_column(scored_df) == collect_last_column(
        loan_default_model(spark, tables)
    )


def test_segments_are_compact_and_converged(spark, samples):
    data_dir = samples / "sf0.01"
    features_sql = f"""{TYPED_TRANSACTIONS_CTE}
        SELECT numrun, log10(count(*)), log10(avg(monto_transaccion)), avg(is_advance::INT)
        FROM typed JOIN tarjeta_cliente USING (nro_tarjeta) JOIN cliente USING (numrun)
        WHERE monto_transaccion > 0 GROUP BY numrun"""
    rows = np.array(rows_of(card_customer_segments(spark, data_dir)))
    assert rows[:, :4] == pytest.approx(
        np.array(fetch_sorted_sql_rows(features_sql, data_dir)), rel=1e-9
    )

    features = rows[:, 1:4]
    segments = rows[:, 4].astype(int)
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [scaled[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert np.sum((scaled - centroids[segments]) ** 2) <= 0.5 * np.sum(scaled**2)
    nearest_centroids = np.sum((scaled[:, None] - centroids) ** 2, axis=2).argmin(
        axis=1
    )
    assert np.mean(nearest_centroids == segments) >= 0.95


def test_forecast_beats_previous_quarter_mean(spark, samples):
    data_dir = samples / "sf0.1"
    daily_sql = f"""{TYPED_TRANSACTIONS_CTE}
        SELECT fecha_transaccion::DATE AS day, sum(monto_total_transaccion)::BIGINT FROM typed
        WHERE is_advance AND day BETWEEN DATE '2026-07-01' AND DATE '2026-12-31' GROUP BY day"""
    volumes = fetch_sorted_sql_rows(daily_sql, data_dir)
    rows = rows_of(advance_volume_forecast(spark, data_dir))
    assert [row[:2] for row in rows] == volumes[92:]
    actual, forecast = np.array([row[1:] for row in rows]).T
    baseline = np.mean([volume for _, volume in volumes[:92]])
    assert np.mean(abs(forecast - actual)) <= 0.8 * np.mean(abs(baseline - actual))


def test_forecast_uses_2019_advances_and_still_beats_baseline(spark, samples):
    tables = Tables(spark, samples / "sf0.1")
    timestamp = F.col("fecha_transaccion")
    backdated_df = (
        tables[TRANSACTIONS]
        .filter(F.year(timestamp) == 2024)
        .withColumns(
            {
                "fecha_transaccion": timestamp - F.expr("INTERVAL 5 YEARS"),
                "nro_transaccion": -F.col("nro_transaccion") - 1,
            }
        )
    )
    extended_tables = tables.replacing(
        **{TRANSACTIONS: tables[TRANSACTIONS].union(backdated_df)}
    )
    previous_quarter = {"first_day": date(2026, 7, 1), "last_day": date(2026, 9, 30)}
    scenarios = [(tables, {}), (extended_tables, {}), (tables, previous_quarter)]
    (_, original_forecast), (actual, forecast), (previous_actual, _) = (
        np.array(
            [
                row[1:]
                for row in rows_of(advance_volume_forecast(spark, source, **period))
            ]
        ).T
        for source, period in scenarios
    )
    assert not np.allclose(forecast, original_forecast)
    assert np.mean(abs(forecast - actual)) <= 0.8 * np.mean(
        abs(previous_actual.mean() - actual)
    )
    stale_forecast_df = advance_volume_forecast(
        spark, tables.replacing(**{TRANSACTIONS: backdated_df})
    )
    assert 0.2 < stale_forecast_df.agg(F.avg("forecast")).first()[0] / actual.mean() < 5


def test_advance_anomaly_scores_are_relative_to_customer_history(spark):
    noon = datetime(2026, 1, 1, 12)
    night = datetime(2026, 1, 1, 3)
    profiles = {card: (noon, 20_000) for card in range(1, 20)} | {
        20: (night, 2_000_000)
    }
    rows = [
        (card, n, timestamp, amount + n * amount // 100, 1)
        for card, (timestamp, amount) in profiles.items()
        for n in range(30)
    ]
    injected = [
        (1, 99, noon, 2_000_000, 1),
        (2, 99, night, 22_000, 1),
        (3, 99, None, None, 1),
    ]
    tables = make_tables(
        spark,
        catalogo=codes("tipo_transaccion_tarjeta", "Avance"),
        cliente=make_records(
            "nro_cliente numrun", *((card, card) for card in profiles)
        ),
        tarjeta_cliente=make_records(
            "nro_tarjeta numrun", *((card, card) for card in profiles)
        ),
        transaccion_tarjeta_cliente=make_records(
            "nro_tarjeta nro_transaccion fecha_transaccion monto_total_transaccion "
            "cod_tptran_tarjeta",
            *rows,
            *injected,
        ),
    )
    ranked = unusual_advance_scores(spark, tables).orderBy(F.desc("score")).collect()
    assert len(ranked) == len(rows) + len(injected)
    assert [(*row[:2], row.main_reason) for row in ranked[:2]] == [
        (1, 99, "amount"),
        (2, 99, "time"),
    ]
    assert [row[:2] for row in ranked if row.needs_review] == [(1, 99)]


@pytest.mark.parametrize(
    ("model", "column"),
    [
        (advance_volume_forecast, "forecast"),
        (unusual_advance_scores, "score"),
        (card_customer_segments, "segment"),
    ],
)
def test_edge_case_rows_produce_finite_non_negative_outputs(
    spark, awkward, model, column
):
    values = collect_last_column(model(spark, awkward).select(column))
    assert values
    assert all(math.isfinite(value) and value >= 0 for value in values)


def test_models_handle_empty_input(spark, tmp_path):
    empty_input = write_tables(tmp_path, {})
    for model in (*CLASSIFIERS, card_customer_segments, unusual_advance_scores):
        assert rows_of(model(spark, empty_input)) == []
    assert (
        collect_last_column(advance_volume_forecast(spark, empty_input)) == [0.0] * 92
    )


@pytest.mark.parametrize("model", [late_payment_model, loan_default_model])
def test_category_aggregates_use_broadcast_joins(spark, samples, monkeypatch, model):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        model(spark, samples / "sf0.01")
    joins = re.findall(
        r"(\w+)Join \[(?:esp_id|cod_credito|cod_tipo_cliente)", "".join(plans)
    )
    assert set(joins) == {"BroadcastHash"}

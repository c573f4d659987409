-- Row counts and control totals of the four tables of the card year-end.
WITH transactions AS (
    SELECT DISTINCT t.*, k.nombre AS type_name, k.codigo IS NOT NULL AS type_listed
    FROM transaccion_tarjeta_cliente t
    LEFT JOIN catalogo k ON k.tabla = 'tipo_transaccion_tarjeta' AND k.codigo = cod_tptran_tarjeta
), owned AS (
    SELECT t.*, numrun, dvrun, cod_tipo_cliente,
           floor(coalesce(monto_transaccion, 0) / 100000)::BIGINT AS blocks,
           regexp_matches(upper(k.nombre), 'DUE|PENSION|TERCERA') AS earns_bonus
    FROM transactions t
    JOIN tarjeta_cliente USING (nro_tarjeta)
    JOIN cliente USING (numrun)
    JOIN catalogo k ON k.tabla = 'tipo_cliente' AND k.codigo = cod_tipo_cliente
), points AS (
    SELECT *, sum(monto_transaccion) OVER (PARTITION BY numrun) AS spent,
           blocks * CASE WHEN earns_bonus AND spent >= 900001 THEN 950
                         WHEN earns_bonus AND spent >= 700001 THEN 800
                         WHEN earns_bonus AND spent >= 500000 THEN 550
                         ELSE 250 END AS points
    FROM owned
    WHERE year(fecha_transaccion) = 2025
), advances AS (
    SELECT DISTINCT t.*, k.nombre AS type_name, coalesce(monto_total_transaccion, 0) AS amount
    FROM transaccion_tarjeta_cliente t
    JOIN catalogo k ON k.tabla = 'tipo_transaccion_tarjeta' AND k.codigo = cod_tptran_tarjeta
    WHERE upper(k.nombre) LIKE '%AVANCE%'
), levied AS (
    SELECT a.*, numrun, dvrun,
           round(amount::DECIMAL(20) * porcentaje * 0.01)::BIGINT AS levy,
           count(b.codigo) OVER advance AS bands
    FROM advances a
    JOIN tarjeta_cliente USING (nro_tarjeta)
    JOIN cliente USING (numrun)
    LEFT JOIN catalogo b ON b.tabla = 'tramo_aporte_sbif' AND amount BETWEEN desde AND hasta
    WHERE fecha_transaccion IS NOT NULL
    WINDOW advance AS (PARTITION BY nro_tarjeta, nro_transaccion)
    QUALIFY row_number() OVER (advance ORDER BY desde, b.codigo) = 1
), points_totals AS (
    SELECT count(*) AS detail_rows, coalesce(sum(points), 0)::BIGINT AS control_total,
           (SELECT count(DISTINCT month(fecha_transaccion)) FROM transactions
            WHERE year(fecha_transaccion) = 2025) AS summary_rows
    FROM points
    WHERE type_listed
), levy_totals AS (
    SELECT count(*) AS detail_rows, coalesce(sum(levy), 0)::BIGINT AS control_total,
           (SELECT 2 * count(DISTINCT month(fecha_transaccion)) FROM advances
            WHERE year(fecha_transaccion) = 2026) AS summary_rows,
           count(levy) = count(*)
               AND EXISTS (FROM catalogo WHERE tabla = 'tramo_aporte_sbif') AS published
    FROM levied
    WHERE year(fecha_transaccion) = 2026
)
SELECT 'detalle_puntos_tarjeta_catb' AS output_name, 2025 AS report_year,
       detail_rows AS row_count, control_total, true AS published
FROM points_totals
UNION ALL
SELECT 'resumen_puntos_tarjeta_catb', 2025, summary_rows, control_total, true FROM points_totals
UNION ALL
SELECT 'detalle_aporte_sbif', 2026, detail_rows, control_total, published FROM levy_totals
UNION ALL
SELECT 'resumen_aporte_sbif', 2026, summary_rows, control_total, published FROM levy_totals

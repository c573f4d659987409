-- Each year's strict counts, beside the figures of the latest year that reconciled.
WITH advances AS (
    SELECT DISTINCT t.*, k.nombre AS type_name, coalesce(monto_total_transaccion, 0) AS amount
    FROM transaccion_tarjeta_cliente t
    JOIN catalogo k ON k.tabla = 'tipo_transaccion_tarjeta' AND k.codigo = cod_tptran_tarjeta
    WHERE upper(k.nombre) LIKE '%AVANCE%'
), expected AS (
    SELECT year(fecha_transaccion) AS levy_year, amount, c.numrun IS NOT NULL AS owned,
           (SELECT count(*) FROM catalogo
            WHERE tabla = 'tramo_aporte_sbif'
              AND monto_total_transaccion BETWEEN desde AND hasta) AS bands
    FROM advances
    LEFT JOIN tarjeta_cliente t USING (nro_tarjeta)
    LEFT JOIN cliente c ON c.numrun = t.numrun
    WHERE upper(type_name) NOT LIKE '%COMPRA%'
), years AS (
    SELECT levy_year, count(amount) AS expected,
           count(*) FILTER (NOT owned) AS no_customer,
           count(*) FILTER (owned AND bands = 0) AS no_band,
           count(*) FILTER (owned AND bands > 1) AS several_bands,
           count(*) FILTER (owned AND bands = 1) AS processed,
           coalesce(sum(amount), 0) AS total
    FROM (VALUES (2024), (2025), (2026)) v(levy_year)
    LEFT JOIN expected USING (levy_year)
    GROUP BY levy_year
)
SELECT y.levy_year::INT AS levy_year, y.expected, y.no_customer, y.no_band, y.several_bands,
       y.processed, y.processed = y.expected AS published,
       coalesce(s.processed, 0) AS stored_rows, coalesce(s.total, 0)::BIGINT AS stored_amount
FROM years y
LEFT JOIN years s ON s.processed = s.expected AND s.levy_year <= y.levy_year
QUALIFY row_number() OVER (PARTITION BY y.levy_year ORDER BY s.levy_year DESC) = 1

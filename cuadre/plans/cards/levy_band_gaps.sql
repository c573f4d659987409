-- The ranges of amounts that no band covers, by a sweep over the bands in order.
WITH limits AS (
    SELECT -9223372036854775808::HUGEINT AS lowest, 9223372036854775807::HUGEINT AS highest
), bands AS (
    SELECT desde::HUGEINT AS desde, hasta::HUGEINT AS hasta FROM catalogo
    WHERE tabla = 'tramo_aporte_sbif' AND desde <= hasta
    UNION ALL SELECT lowest - 1, lowest - 1 FROM limits
    UNION ALL SELECT highest + 1, highest + 1 FROM limits
), gaps AS (
    SELECT max(hasta) OVER (ORDER BY desde ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1
               AS low, desde - 1 AS high
    FROM bands
    QUALIFY low <= high
), advances AS (
    SELECT DISTINCT t.*, coalesce(monto_total_transaccion, 0) AS pesos
    FROM transaccion_tarjeta_cliente t
    JOIN catalogo ON tabla = 'tipo_transaccion_tarjeta' AND codigo = cod_tptran_tarjeta
    WHERE upper(nombre) LIKE '%AVANCE%'
)
SELECT (row_number() OVER (ORDER BY low))::INT AS gap_no, nullif(low, lowest)::BIGINT AS gap_from,
       nullif(high, highest)::BIGINT AS gap_to, count(pesos) AS advances,
       coalesce(sum(pesos), 0)::BIGINT AS amount
FROM limits, gaps LEFT JOIN advances ON pesos BETWEEN low AND high
GROUP BY low, high, lowest, highest

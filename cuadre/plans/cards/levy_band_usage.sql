-- Each levy band's soundness and the advances that it contains and wins.
WITH advances AS (
    SELECT DISTINCT t.*, k.nombre AS type_name, coalesce(monto_total_transaccion, 0) AS amount
    FROM transaccion_tarjeta_cliente t
    JOIN catalogo k ON k.tabla = 'tipo_transaccion_tarjeta' AND k.codigo = cod_tptran_tarjeta
    WHERE upper(k.nombre) LIKE '%AVANCE%'
), bands AS (
    SELECT * FROM catalogo WHERE tabla = 'tramo_aporte_sbif'
), matches AS (
    SELECT codigo, amount,
           row_number() OVER (
               PARTITION BY nro_tarjeta, nro_transaccion ORDER BY desde, codigo) = 1 AS wins
    FROM advances
    JOIN bands ON amount BETWEEN desde AND hasta
), judged AS (
    SELECT codigo,
           CASE WHEN desde IS NULL OR hasta IS NULL THEN 'null_bound'
                WHEN desde > hasta THEN 'inverted'
                WHEN EXISTS (FROM bands o WHERE o.codigo <> b.codigo AND o.desde <= o.hasta
                             AND o.desde <= b.hasta AND b.desde <= o.hasta) THEN 'overlapping'
                ELSE 'ok' END AS status
    FROM bands b
)
SELECT codigo, status, count(amount) AS matched, count(*) FILTER (wins) AS won,
       coalesce(sum(amount) FILTER (wins), 0)::BIGINT AS won_amount
FROM judged
LEFT JOIN matches USING (codigo)
GROUP BY ALL

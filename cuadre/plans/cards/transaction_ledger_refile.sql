WITH transactions AS (
    SELECT monto_transaccion, fecha_carga < DATE '2026-01-01' AS is_early, count(*) AS copies
    FROM transaccion_tarjeta_cliente
    GROUP BY nro_tarjeta, nro_transaccion, monto_transaccion, fecha_carga
)
SELECT
    stage,
    coalesce(sum(copies), 0)::BIGINT AS offered,
    coalesce(sum(copies - 1), 0)::BIGINT AS repeated,
    count(copies) FILTER (is_early AND stage = 'after') AS refused,
    count(copies) FILTER (NOT is_early OR stage = 'before') AS inserted,
    count(copies) AS ledger_rows,
    coalesce(sum(monto_transaccion), 0)::BIGINT AS ledger_amount
FROM (VALUES ('before'), ('after')) AS stages (stage)
LEFT JOIN transactions ON is_early OR stage = 'after'
GROUP BY stage

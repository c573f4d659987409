-- The rows delivered for each table and month, and the distinct ones with their amount.
WITH dated(table_name, year_month, amount, copies) AS (
    SELECT 'transaccion_tarjeta_cliente', year(fecha_transaccion) * 100 + month(fecha_transaccion),
           monto_transaccion, copies
    FROM (SELECT *, count(*) AS copies FROM transaccion_tarjeta_cliente GROUP BY ALL)
    UNION ALL
    SELECT 'atencion', year(fecha_atencion) * 100 + month(fecha_atencion), costo, copies
    FROM (SELECT *, count(*) AS copies FROM atencion GROUP BY ALL)
), periodic(table_name, period, amount, copies) AS (
    SELECT 'gasto_comun', anno_mes_pcgc, monto_total_gc, copies
    FROM (SELECT *, count(*) AS copies FROM gasto_comun GROUP BY ALL)
    UNION ALL
    SELECT 'pago_gasto_comun', anno_mes_pcgc, monto_cancelado, copies
    FROM (SELECT *, count(*) AS copies FROM pago_gasto_comun GROUP BY ALL)
), filed AS (
    FROM dated
    UNION ALL
    SELECT table_name,
           CASE WHEN period BETWEEN 100000 AND 999999 AND period % 100 BETWEEN 1 AND 12
                THEN period END,
           amount, copies
    FROM periodic
)
SELECT table_name, coalesce(year_month, 0)::INT AS year_month, sum(copies)::BIGINT AS delivered,
       count(*) AS stored_rows, coalesce(sum(amount), 0)::BIGINT AS stored_amount
FROM filed
GROUP BY ALL

-- Where each month's delivered transactions are lost before the points detail.
WITH traced AS (
    SELECT coalesce(strftime(fecha_transaccion, '%Y%m')::INT, 0) AS year_month,
           times, monto_transaccion,
           CASE WHEN card.nro_tarjeta IS NULL THEN 1 WHEN c.numrun IS NULL THEN 2
                WHEN k.codigo IS NULL THEN 3 WHEN ck.codigo IS NULL THEN 4 ELSE 5 END AS step
    FROM (SELECT *, count(*) AS times FROM transaccion_tarjeta_cliente GROUP BY ALL) t
    LEFT JOIN tarjeta_cliente card ON card.nro_tarjeta = t.nro_tarjeta
    LEFT JOIN cliente c ON c.numrun = card.numrun
    LEFT JOIN catalogo k ON k.tabla = 'tipo_transaccion_tarjeta' AND k.codigo = cod_tptran_tarjeta
    LEFT JOIN catalogo ck ON ck.tabla = 'tipo_cliente' AND ck.codigo = cod_tipo_cliente
)
SELECT year_month, sum(times)::BIGINT AS delivered, sum(times - 1)::BIGINT AS copies,
       count(*) FILTER (step = 1) AS no_card, count(*) FILTER (step = 2) AS no_customer,
       count(*) FILTER (step = 3) AS no_transaction_type,
       count(*) FILTER (step = 4) AS no_customer_type, count(*) FILTER (step = 5) AS processed,
       coalesce(sum(monto_transaccion) FILTER (step < 5), 0)::BIGINT AS lost_amount
FROM traced
GROUP BY year_month

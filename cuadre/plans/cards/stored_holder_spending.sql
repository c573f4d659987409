-- The cards of each customer type, and what they spent in 2025.
WITH spending AS (
    SELECT nro_tarjeta, count(*) AS transactions, sum(monto_transaccion) AS amount
    FROM (SELECT DISTINCT * FROM transaccion_tarjeta_cliente WHERE year(fecha_transaccion) = 2025)
    GROUP BY ALL
)
SELECT cod_tipo_cliente, count(*) AS cards, coalesce(sum(transactions), 0)::BIGINT AS transactions,
       coalesce(sum(amount), 0)::BIGINT AS amount
FROM tarjeta_cliente
JOIN cliente USING (numrun)
LEFT JOIN spending USING (nro_tarjeta)
GROUP BY ALL

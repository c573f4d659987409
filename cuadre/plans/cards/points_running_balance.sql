-- Each transaction with its customer's balance of base points and yearly spending.
WITH earned AS (
    SELECT DISTINCT t.*, numrun, coalesce(monto_transaccion, 0) AS amount,
           floor(amount / 100000)::BIGINT * 250 AS base_points
    FROM transaccion_tarjeta_cliente t
    JOIN tarjeta_cliente USING (nro_tarjeta)
    JOIN cliente USING (numrun)
    WHERE fecha_transaccion IS NOT NULL
)
SELECT nro_tarjeta, nro_transaccion, numrun, base_points,
       (sum(base_points) OVER so_far)::BIGINT AS balance,
       (sum(amount) OVER (PARTITION BY numrun, year(fecha_transaccion)))::BIGINT AS year_total
FROM earned
WINDOW so_far AS (PARTITION BY numrun ORDER BY fecha_transaccion, nro_tarjeta, nro_transaccion)

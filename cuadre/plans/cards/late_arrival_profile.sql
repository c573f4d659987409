-- How late each month's transactions were loaded.
WITH delays AS (
    SELECT DISTINCT *,
           (year(fecha_transaccion) * 100 + month(fecha_transaccion))::INT AS year_month,
           (fecha_carga::DATE - fecha_transaccion::DATE)::INT AS delay,
           fecha_carga::DATE > last_day(fecha_transaccion) AS is_late
    FROM transaccion_tarjeta_cliente
    WHERE fecha_transaccion IS NOT NULL
)
SELECT year_month, count(*) AS transactions, count(*) FILTER (is_late) AS after_month_end,
       coalesce(sum(monto_transaccion) FILTER (is_late), 0)::BIGINT AS late_amount,
       max(delay) AS max_delay,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay
FROM delays
GROUP BY year_month

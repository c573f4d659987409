-- What each yearly load, which reaches back into December, offers and adds.
WITH deliveries AS (
    SELECT nro_tarjeta, nro_transaccion, fecha_carga, monto_transaccion, count(*) AS times
    FROM transaccion_tarjeta_cliente
    GROUP BY ALL
), known AS (
    SELECT load_year, times, monto_transaccion, year(fecha_carga) = load_year AS is_new,
           fecha_carga >= make_date(load_year - 1, 12, 1) AS is_offered
    FROM (SELECT DISTINCT year(fecha_carga)::INT AS load_year FROM deliveries)
    JOIN deliveries ON year(fecha_carga) <= load_year
)
SELECT load_year, (sum(times) FILTER (is_offered))::BIGINT AS offered,
       (sum(times - 1) FILTER (is_offered))::BIGINT AS repeated,
       count(*) FILTER (is_offered AND NOT is_new) AS refused,
       count(*) FILTER (is_new) AS inserted, count(*) AS ledger_rows,
       coalesce(sum(monto_transaccion), 0)::BIGINT AS ledger_amount
FROM known
GROUP BY load_year

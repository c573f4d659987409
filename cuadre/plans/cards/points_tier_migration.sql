-- Moves of bonus customers between tiers into 2025 and into 2026.
WITH transactions AS (
    SELECT DISTINCT t.*, k.nombre AS type_name, k.codigo IS NOT NULL AS type_listed
    FROM transaccion_tarjeta_cliente t
    LEFT JOIN catalogo k ON k.tabla = 'tipo_transaccion_tarjeta' AND k.codigo = cod_tptran_tarjeta
), owned AS (
    SELECT t.*, numrun, dvrun, cod_tipo_cliente,
           floor(coalesce(monto_transaccion, 0) / 100000)::BIGINT AS blocks,
           regexp_matches(upper(k.nombre), 'DUE|PENSION|TERCERA') AS earns_bonus
    FROM transactions t
    JOIN tarjeta_cliente USING (nro_tarjeta)
    JOIN cliente USING (numrun)
    JOIN catalogo k ON k.tabla = 'tipo_cliente' AND k.codigo = cod_tipo_cliente
), customer_years AS (
    SELECT numrun, unnest([2024, 2025, 2026]) AS spent_in
    FROM cliente
    JOIN catalogo ON tabla = 'tipo_cliente' AND codigo = cod_tipo_cliente
    WHERE regexp_matches(upper(nombre), 'DUE|PENSION|TERCERA')
), tiers AS (
    SELECT c.numrun, spent_in, coalesce(sum(monto_transaccion), 0) AS spent,
           (spent >= 500000)::INT + (spent >= 700001)::INT + (spent >= 900001)::INT AS tier
    FROM customer_years c
    LEFT JOIN owned o ON o.numrun = c.numrun AND year(fecha_transaccion) = spent_in
    GROUP BY c.numrun, spent_in
), moves AS (
    SELECT b.spent_in AS to_year, a.tier AS from_tier, b.tier AS to_tier,
           b.spent - a.spent AS change
    FROM tiers a
    JOIN tiers b ON b.numrun = a.numrun AND b.spent_in = a.spent_in + 1
), grid AS (
    SELECT (2025 + n // 16)::INT AS to_year, (n // 4 % 4)::INT AS from_tier, (n % 4)::INT AS to_tier
    FROM range(32) r(n)
)
SELECT to_year, from_tier, to_tier, count(change) AS customers,
       coalesce(sum(change), 0)::BIGINT AS total_change
FROM grid
LEFT JOIN moves USING (to_year, from_tier, to_tier)
GROUP BY ALL

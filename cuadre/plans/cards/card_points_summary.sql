-- Amounts and points per category in each active month of 2025.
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
), points AS (
    SELECT *, sum(monto_transaccion) OVER (PARTITION BY numrun) AS spent,
           blocks * CASE WHEN earns_bonus AND spent >= 900001 THEN 950
                         WHEN earns_bonus AND spent >= 700001 THEN 800
                         WHEN earns_bonus AND spent >= 500000 THEN 550
                         ELSE 250 END AS points
    FROM owned
    WHERE year(fecha_transaccion) = 2025
), categorised AS (
    SELECT strftime(fecha_transaccion, '%m%Y') AS mes_anno, monto_transaccion AS amount, points,
           CASE WHEN upper(type_name) LIKE '%SUPER%' THEN 'savances'
                WHEN upper(type_name) LIKE '%AVANCE%' THEN 'avances'
                ELSE 'compras' END AS category
    FROM points
    WHERE type_listed
), months AS (
    SELECT DISTINCT strftime(fecha_transaccion, '%m%Y') AS mes_anno
    FROM transactions
    WHERE year(fecha_transaccion) = 2025
)
SELECT mes_anno,
       coalesce(sum(amount) FILTER (category = 'compras'), 0)::BIGINT AS monto_total_compras,
       coalesce(sum(points) FILTER (category = 'compras'), 0)::BIGINT AS total_puntos_compras,
       coalesce(sum(amount) FILTER (category = 'avances'), 0)::BIGINT AS monto_total_avances,
       coalesce(sum(points) FILTER (category = 'avances'), 0)::BIGINT AS total_puntos_avances,
       coalesce(sum(amount) FILTER (category = 'savances'), 0)::BIGINT AS monto_total_savances,
       coalesce(sum(points) FILTER (category = 'savances'), 0)::BIGINT AS total_puntos_savances
FROM months
LEFT JOIN categorised USING (mes_anno)
GROUP BY mes_anno

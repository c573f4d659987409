-- The points of each card transaction of 2025.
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
)
SELECT numrun, dvrun, nro_tarjeta, nro_transaccion, fecha_transaccion,
       type_name AS tipo_transaccion, monto_transaccion, points AS puntos_allthebest
FROM points
WHERE type_listed

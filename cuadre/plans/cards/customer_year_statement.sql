-- Each customer's loan reward, card points and levy in 2025.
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
), advances AS (
    SELECT DISTINCT t.*, k.nombre AS type_name, coalesce(monto_total_transaccion, 0) AS amount
    FROM transaccion_tarjeta_cliente t
    JOIN catalogo k ON k.tabla = 'tipo_transaccion_tarjeta' AND k.codigo = cod_tptran_tarjeta
    WHERE upper(k.nombre) LIKE '%AVANCE%'
), levied AS (
    SELECT a.*, numrun, dvrun,
           round(amount::DECIMAL(20) * porcentaje * 0.01)::BIGINT AS levy,
           count(b.codigo) OVER advance AS bands
    FROM advances a
    JOIN tarjeta_cliente USING (nro_tarjeta)
    JOIN cliente USING (numrun)
    LEFT JOIN catalogo b ON b.tabla = 'tramo_aporte_sbif' AND amount BETWEEN desde AND hasta
    WHERE fecha_transaccion IS NOT NULL
    WINDOW advance AS (PARTITION BY nro_tarjeta, nro_transaccion)
    QUALIFY row_number() OVER (advance ORDER BY desde, b.codigo) = 1
), loans AS (
    SELECT nro_cliente, sum(monto_solicitado)::BIGINT AS granted
    FROM credito_cliente
    WHERE year(fecha_otorga_cred) = 2025
    GROUP BY nro_cliente
), cards AS (
    SELECT numrun, sum(monto_transaccion) AS amount, sum(points) FILTER (type_listed) AS earned
    FROM points
    GROUP BY numrun
), levies AS (
    SELECT numrun, sum(levy) AS due FROM levied WHERE year(fecha_transaccion) = 2025 GROUP BY numrun
)
SELECT nro_cliente, coalesce(granted, 0) AS borrowed,
       borrowed // 100000 * CASE WHEN (upper(nombre) LIKE '%INDEPEND%') IS NOT TRUE THEN 1200
                                 WHEN borrowed <= 1000000 THEN 1300
                                 WHEN borrowed <= 3000000 THEN 1500
                                 ELSE 1750 END AS reward,
       coalesce(amount, 0)::BIGINT AS spent, coalesce(earned, 0)::BIGINT AS points,
       coalesce(due, 0)::BIGINT AS levy
FROM cliente
JOIN catalogo ON tabla = 'tipo_cliente' AND codigo = cod_tipo_cliente
LEFT JOIN loans USING (nro_cliente)
LEFT JOIN cards USING (numrun)
LEFT JOIN levies USING (numrun)

-- The first-match levy on each advance of 2026.
WITH advances AS (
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
)
SELECT numrun, dvrun, nro_tarjeta, nro_transaccion, fecha_transaccion,
       substr(type_name, 1, 40) AS tipo_transaccion,
       monto_total_transaccion AS monto_transaccion, levy AS aporte_sbif
FROM levied
WHERE year(fecha_transaccion) = 2026

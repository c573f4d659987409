-- The strict levy of 2026 per month and category with a positive amount.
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
SELECT strftime(fecha_transaccion, '%m%Y') AS mes_anno,
       CASE WHEN upper(type_name) LIKE 'S%PER%' THEN 'Súper Avance en Efectivo'
            ELSE 'Avance en Efectivo' END AS tipo_transaccion,
       sum(amount)::BIGINT AS monto_total_transacciones,
       CASE WHEN count(levy) = count(*) THEN sum(levy)::BIGINT END AS aporte_total_abif
FROM levied
WHERE year(fecha_transaccion) = 2026 AND upper(type_name) NOT LIKE '%COMPRA%'
  AND monto_total_transaccion IS NOT NULL AND bands = 1
GROUP BY 1, 2
HAVING sum(amount) > 0

-- The monthly levy of all years, with the year to date and the year before.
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
), months AS (
    SELECT date_trunc('month', fecha_transaccion) AS start, count(*) AS advances,
           coalesce(sum(levy), 0)::BIGINT AS levy
    FROM levied
    GROUP BY 1
)
SELECT row_number() OVER (ORDER BY m.start) AS line_no, strftime(m.start, '%m%Y') AS mes_anno,
       m.advances, m.levy, (sum(m.levy) OVER so_far)::BIGINT AS levy_year_to_date,
       earlier.levy AS levy_year_before
FROM months m
LEFT JOIN months earlier ON earlier.start = m.start - INTERVAL 1 YEAR
WINDOW so_far AS (PARTITION BY year(m.start) ORDER BY m.start)

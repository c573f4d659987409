-- Each month's first-match levy, split by what the strict rules do with it.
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
), grouped AS (
    SELECT (year(fecha_transaccion) * 100 + month(fecha_transaccion))::INT AS year_month, levy,
           CASE WHEN upper(type_name) LIKE '%COMPRA%' THEN 'purchase'
                WHEN monto_total_transaccion IS NULL OR bands <> 1 THEN 'refused'
                ELSE 'strict' END AS rule
    FROM levied
)
SELECT year_month, count(*) AS first_match_rows,
       coalesce(sum(levy), 0)::BIGINT AS first_match_levy,
       count(*) FILTER (rule = 'purchase') AS purchase_rows,
       coalesce(sum(levy) FILTER (rule = 'purchase'), 0)::BIGINT AS purchase_levy,
       count(*) FILTER (rule = 'refused') AS refused_rows,
       coalesce(sum(levy) FILTER (rule = 'refused'), 0)::BIGINT AS refused_levy,
       count(*) FILTER (rule = 'strict') AS strict_rows,
       coalesce(sum(levy) FILTER (rule = 'strict'), 0)::BIGINT AS strict_levy
FROM grouped
GROUP BY year_month

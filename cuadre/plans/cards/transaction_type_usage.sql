-- The category of each transaction type in the three summaries, with its volume.
SELECT codigo AS cod_tptran_tarjeta, nombre AS tipo_transaccion,
       CASE WHEN upper(nombre) LIKE '%SUPER%' THEN 'savances'
            WHEN upper(nombre) LIKE '%AVANCE%' THEN 'avances'
            ELSE 'compras' END AS points_category,
       CASE WHEN (upper(nombre) LIKE '%AVANCE%') IS NOT TRUE THEN NULL
            WHEN regexp_matches(upper(nombre[1:40]), 'SUPER|SÚPER') THEN 'Súper Avance'
            ELSE 'Avance' END AS levy_category,
       CASE WHEN levy_category IS NULL OR upper(nombre) LIKE '%COMPRA%' THEN NULL
            WHEN upper(nombre) LIKE 'S%PER%' THEN 'Súper Avance en Efectivo'
            ELSE 'Avance en Efectivo' END AS strict_category,
       count(nro_tarjeta) AS transactions, coalesce(sum(monto_transaccion), 0)::BIGINT AS amount
FROM catalogo
LEFT JOIN (SELECT DISTINCT * FROM transaccion_tarjeta_cliente) t ON t.cod_tptran_tarjeta = codigo
WHERE tabla = 'tipo_transaccion_tarjeta'
GROUP BY codigo, nombre

-- Each loan's instalments before and after all its valid requests are applied once.
WITH loans AS (
    SELECT nro_solic_credito, nro_cliente, nro_cuota AS last_number,
           fecha_venc_cuota AS last_due, valor_cuota AS last_value,
           CASE WHEN upper(nombre) LIKE '%HIPOTEC%' THEN 'HIPOTECARIO'
                WHEN upper(nombre) LIKE '%CONSUM%' THEN 'CONSUMO'
                WHEN upper(nombre) LIKE '%AUTOMOT%' THEN 'AUTOMOTRIZ' END AS product,
           (SELECT count(*) >= 2 FROM credito_cliente o
            WHERE o.nro_cliente = l.nro_cliente AND year(o.fecha_solic_cred) = 2025) AS waived
    FROM credito_cliente l
    JOIN catalogo ON tabla = 'credito' AND codigo = cod_credito
    LEFT JOIN (FROM cuota_credito_cliente
               QUALIFY nro_cuota = max(nro_cuota) OVER (PARTITION BY nro_solic_credito))
        USING (nro_solic_credito)
), rates(product, cuotas_postergar, rate) AS (
    VALUES ('HIPOTECARIO', 1, 0.0), ('HIPOTECARIO', 2, 0.005), ('CONSUMO', 1, 0.01),
           ('AUTOMOTRIZ', 1, 0.02)
), valid AS (
    SELECT id_solicitud, l.*, cuotas_postergar AS n, rate,
           row_number() OVER (PARTITION BY nro_solic_credito ORDER BY id_solicitud) AS turn
    FROM (SELECT DISTINCT * FROM solicitud WHERE tipo = 'POSTERGACION')
    JOIN loans l USING (nro_solic_credito, nro_cliente)
    JOIN rates USING (product, cuotas_postergar)
    WHERE last_number IS NOT NULL
), lengths AS (
    SELECT nro_solic_credito, count(*) AS rows_before FROM cuota_credito_cliente GROUP BY 1
)
SELECT nro_solic_credito, count(*) AS requests_applied, rows_before,
       (rows_before + sum(n))::BIGINT AS rows_after,
       (max(valid.last_number) + sum(n))::BIGINT AS last_number
FROM valid
JOIN lengths USING (nro_solic_credito)
GROUP BY nro_solic_credito, rows_before

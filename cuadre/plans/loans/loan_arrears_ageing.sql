-- The loan book by product and age of arrears on 1 July 2026.
WITH loans AS (
    SELECT cod_credito, count(nro_cuota) AS instalments, sum(valor_cuota) AS amount,
           DATE '2026-07-01' - min(fecha_venc_cuota) AS overdue,
           CASE WHEN overdue > 90 THEN 'over_90' WHEN overdue > 60 THEN '61-90'
                WHEN overdue > 30 THEN '31-60' WHEN overdue > 0 THEN '1-30'
                ELSE 'current' END AS bucket
    FROM credito_cliente l
    LEFT JOIN cuota_credito_cliente q
        ON q.nro_solic_credito = l.nro_solic_credito AND fecha_venc_cuota < DATE '2026-07-01'
       AND (fecha_pago_cuota IS NULL OR fecha_pago_cuota >= DATE '2026-07-01')
    WHERE fecha_otorga_cred < DATE '2026-07-01'
    GROUP BY l.nro_solic_credito, cod_credito
), grid AS (
    SELECT codigo AS cod_credito, unnest(['current', '1-30', '31-60', '61-90', 'over_90']) AS bucket
    FROM catalogo
    WHERE tabla = 'credito'
)
SELECT cod_credito, bucket, count(instalments) AS loans,
       coalesce(sum(instalments), 0)::BIGINT AS overdue_instalments,
       coalesce(sum(amount), 0)::BIGINT AS overdue_amount
FROM grid
LEFT JOIN loans USING (cod_credito, bucket)
GROUP BY ALL

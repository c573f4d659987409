-- The share of each month's loans gone bad by each of the first twelve instalments.
WITH instalments AS (
    SELECT (year(fecha_otorga_cred) * 100 + month(fecha_otorga_cred))::INT AS cohort,
           nro_solic_credito, nro_cuota, unnest(range(1, 13))::INT AS instalment_no,
           fecha_venc_cuota < DATE '2026-12-01'
               AND (fecha_pago_cuota IS NULL OR fecha_pago_cuota - fecha_venc_cuota > 30) AS is_bad
    FROM credito_cliente
    JOIN cuota_credito_cliente USING (nro_solic_credito)
    WHERE fecha_otorga_cred IS NOT NULL
)
SELECT cohort, instalment_no, count(DISTINCT nro_solic_credito) AS loans,
       count(DISTINCT nro_solic_credito)
           FILTER (is_bad AND nro_cuota <= instalment_no) AS bad_loans,
       bad_loans / loans AS bad_share
FROM instalments
GROUP BY cohort, instalment_no

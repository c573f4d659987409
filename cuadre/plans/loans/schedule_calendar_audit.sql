-- Instalments that follow missing numbers or break their loan's monthly rhythm.
WITH anchored AS (
    SELECT nro_solic_credito, nro_cuota, fecha_venc_cuota,
           arg_min(fecha_venc_cuota, nro_cuota) OVER loan AS anchor,
           nro_cuota - min(nro_cuota) FILTER (fecha_venc_cuota IS NOT NULL) OVER loan AS moved,
           coalesce(nro_cuota - lag(nro_cuota) OVER (loan ORDER BY nro_cuota) - 1,
                    greatest(nro_cuota - 1, 0)) AS missing_before
    FROM cuota_credito_cliente
    WINDOW loan AS (PARTITION BY nro_solic_credito)
)
SELECT nro_solic_credito, nro_cuota, fecha_venc_cuota,
       CASE WHEN abs(moved) > 1200 THEN NULL
            WHEN anchor = last_day(anchor) THEN last_day(anchor + to_months(moved::INT))
            ELSE (anchor + to_months(moved::INT))::DATE END AS expected_due,
       missing_before
FROM anchored
WHERE missing_before > 0 OR (fecha_venc_cuota = expected_due) IS NOT TRUE

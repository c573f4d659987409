-- Every deferral that each loan could take.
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
)
SELECT nro_solic_credito, cuotas_postergar::BIGINT AS cuotas_postergar, last_number,
       round(last_value::DECIMAL(20) * (1 + rate))::BIGINT AS new_value,
       cuotas_postergar * (new_value - last_value) AS surcharge,
       CASE WHEN last_due = last_day(last_due)
            THEN last_day(last_due + to_months(cuotas_postergar::INT))
            ELSE (last_due + to_months(cuotas_postergar::INT))::DATE END AS final_due,
       waived
FROM loans
JOIN rates USING (product)
WHERE last_number IS NOT NULL

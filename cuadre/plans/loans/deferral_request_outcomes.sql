-- Each deferral request's surcharge or first reason for refusal.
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
SELECT DISTINCT id_solicitud, product AS tipo_credito,
       CASE WHEN waived IS NULL THEN 'not_found' WHEN product IS NULL THEN 'unknown_product'
            WHEN rate IS NULL THEN 'bad_count' WHEN last_number IS NULL THEN 'no_instalments'
            ELSE 'accepted' END AS outcome,
       CASE WHEN outcome = 'accepted' THEN rate::DECIMAL(7, 4) END AS tasa
FROM solicitud
LEFT JOIN loans USING (nro_solic_credito, nro_cliente)
LEFT JOIN rates USING (product, cuotas_postergar)
WHERE tipo = 'POSTERGACION'

-- Open amounts by product and due month, comparing the whole schedule before and after the batch.
WITH deferred AS (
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
    ), applied AS (
        SELECT * FROM valid WHERE turn = 1
    )
    SELECT q.* REPLACE (
               CASE WHEN waived THEN last_due ELSE fecha_pago_cuota END AS fecha_pago_cuota,
               CASE WHEN waived THEN last_value ELSE monto_pagado END AS monto_pagado)
    FROM cuota_credito_cliente q
    LEFT JOIN applied a ON a.nro_solic_credito = q.nro_solic_credito AND last_number = nro_cuota
    UNION ALL
    SELECT nro_solic_credito, last_number + step,
           CASE WHEN last_due = last_day(last_due)
                THEN last_day(last_due + to_months(step::INT))
                ELSE (last_due + to_months(step::INT))::DATE END,
           round(last_value::DECIMAL(20) * (1 + rate))::BIGINT, NULL, NULL, NULL, NULL
    FROM (SELECT *, unnest(range(1, n + 1)) AS step FROM applied)
), compared AS (
    SELECT cod_credito, b.nro_cuota IS NULL AS is_added,
           coalesce(year(a.fecha_venc_cuota) * 100 + month(a.fecha_venc_cuota), 0) AS due_month,
           if(b.fecha_pago_cuota IS NULL, coalesce(b.valor_cuota, 0), 0) AS old_amount,
           if(a.fecha_pago_cuota IS NULL, coalesce(a.valor_cuota, 0), 0) AS new_amount
    FROM deferred a
    LEFT JOIN cuota_credito_cliente b USING (nro_solic_credito, nro_cuota)
    JOIN credito_cliente USING (nro_solic_credito)
    JOIN catalogo ON tabla = 'credito' AND codigo = cod_credito
)
SELECT cod_credito, due_month::INT AS due_month, sum(old_amount)::BIGINT AS open_before,
       sum(if(is_added, 0, old_amount - new_amount))::BIGINT AS waived,
       sum(if(is_added, new_amount, 0))::BIGINT AS added, sum(new_amount)::BIGINT AS open_after,
       (sum(sum(new_amount - old_amount))
            OVER (PARTITION BY cod_credito ORDER BY due_month))::BIGINT AS running_change
FROM compared
GROUP BY cod_credito, compared.due_month

-- Each loan's yearly factor before and after its first valid deferral, by halving an interval.
WITH RECURSIVE loans AS (
    SELECT nro_solic_credito, nro_cliente, nro_cuota AS last_number,
           fecha_venc_cuota AS last_due, valor_cuota AS last_value,
           CASE WHEN upper(nombre) LIKE '%HIPOTEC%' THEN 'HIPOTECARIO'
                WHEN upper(nombre) LIKE '%CONSUM%' THEN 'CONSUMO'
                WHEN upper(nombre) LIKE '%AUTOMOT%' THEN 'AUTOMOTRIZ' END AS product,
           (SELECT count(*) >= 2 FROM credito_cliente o
            WHERE o.nro_cliente = l.nro_cliente AND year(o.fecha_solic_cred) = 2025) AS waived
    FROM credito_cliente l
    JOIN catalogo ON tabla = 'credito' AND codigo = cod_credito
    JOIN (FROM cuota_credito_cliente
          QUALIFY nro_cuota = max(nro_cuota) OVER (PARTITION BY nro_solic_credito))
        USING (nro_solic_credito)
), rates(product, cuotas_postergar, rate) AS (
    VALUES ('HIPOTECARIO', 1, 0.0), ('HIPOTECARIO', 2, 0.005), ('CONSUMO', 1, 0.01),
           ('AUTOMOTRIZ', 1, 0.02)
), applied AS (
    SELECT l.*, cuotas_postergar AS n, rate
    FROM (SELECT DISTINCT * FROM solicitud WHERE tipo = 'POSTERGACION')
    JOIN loans l USING (nro_solic_credito, nro_cliente)
    JOIN rates USING (product, cuotas_postergar)
    QUALIFY row_number() OVER (PARTITION BY nro_solic_credito ORDER BY id_solicitud) = 1
), flows(nro_solic_credito, is_after, due, worth) AS (
    SELECT nro_solic_credito, false, fecha_venc_cuota, valor_cuota FROM cuota_credito_cliente
    UNION ALL
    SELECT nro_solic_credito, true, fecha_venc_cuota,
           if(waived AND nro_cuota = last_number, 0, valor_cuota)
    FROM cuota_credito_cliente
    LEFT JOIN applied USING (nro_solic_credito)
    UNION ALL
    SELECT nro_solic_credito, true,
           CASE WHEN last_due = last_day(last_due)
                THEN last_day(last_due + to_months(step::INT))
                ELSE (last_due + to_months(step::INT))::DATE END,
           try_cast(round(last_value::DECIMAL(20) * (1 + rate)) AS BIGINT)
    FROM (SELECT *, unnest(range(1, n + 1)) AS step FROM applied)
), sound AS (
    SELECT f.*, monto_solicitado AS lent, (due - fecha_otorga_cred) / 365 AS years
    FROM flows f
    JOIN credito_cliente USING (nro_solic_credito)
    QUALIFY bool_and((lent > 0 AND years > 0 AND worth >= 0) IS TRUE)
        OVER (PARTITION BY nro_solic_credito, is_after)
), search(nro_solic_credito, is_after, middle, reach) AS (
    SELECT DISTINCT nro_solic_credito, is_after, 0::DOUBLE, 128::DOUBLE FROM sound
    UNION ALL
    SELECT nro_solic_credito, is_after,
           middle + if(sum(worth * exp(least(-middle * years, 600))) > lent, reach, -reach),
           reach / 2
    FROM search
    JOIN sound USING (nro_solic_credito, is_after)
    WHERE reach > 1e-13
    GROUP BY nro_solic_credito, is_after, middle, reach, lent
), factors AS (
    SELECT nro_solic_credito, max(exp(middle)) FILTER (NOT is_after) AS factor_before,
           max(exp(middle)) FILTER (is_after) AS factor_after
    FROM search
    WHERE reach <= 1e-13 AND abs(middle) <= ln(1e100)
    GROUP BY ALL
)
SELECT nro_solic_credito,
       (SELECT count(*) FROM cuota_credito_cliente q
        WHERE q.nro_solic_credito = l.nro_solic_credito) AS instalments,
       coalesce(n, 0) AS added, factor_before, factor_after
FROM credito_cliente l
LEFT JOIN applied USING (nro_solic_credito)
LEFT JOIN factors USING (nro_solic_credito)

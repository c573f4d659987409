-- The answer to every request, from the reward outcomes and a replay of all deferrals.
WITH rewarded AS (
    WITH borrowers AS (
        SELECT c.*, nombre AS type_name,
               (SELECT coalesce(sum(monto_solicitado), 0)::BIGINT FROM credito_cliente l
                WHERE l.nro_cliente = c.nro_cliente AND year(fecha_otorga_cred) = 2025) AS borrowed
        FROM cliente c
        JOIN catalogo ON tabla = 'tipo_cliente' AND codigo = cod_tipo_cliente
    ), rewards AS (
        SELECT *, borrowed // 100000 * CASE WHEN (type_name ILIKE '%independ%') IS NOT TRUE THEN 1200
                                            WHEN borrowed <= 1000000 THEN 1300
                                            WHEN borrowed <= 3000000 THEN 1500
                                            ELSE 1750 END AS reward
        FROM borrowers
    ), typed AS (
        SELECT DISTINCT id_solicitud, fecha_solicitud,
               regexp_replace(upper(run_ingresado), '[-. ]', '', 'g') AS bare,
               substr(bare, 1, length(bare) - 1) AS digits, substr(bare, length(bare)) AS mark,
               CASE WHEN regexp_full_match(digits, '[0-9]{1,10}') THEN digits::BIGINT END AS number
        FROM solicitud
        WHERE tipo = 'PREMIO'
    )
    SELECT id_solicitud,
           CASE WHEN number IS NULL THEN 'invalid_run'
                WHEN nro_cliente IS NULL THEN 'unknown_customer'
                WHEN id_solicitud > min(id_solicitud) OVER (PARTITION BY nro_cliente)
                    THEN 'already_present'
                ELSE 'inserted' END AS outcome,
           nro_cliente, CASE WHEN outcome = 'inserted' THEN reward END AS monto_pesos_todosuma
    FROM typed
    LEFT JOIN rewards ON numrun = number AND upper(dvrun) = mark
), judged AS (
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
), added AS (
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
    ), ends AS (
        SELECT nro_solic_credito, 0::BIGINT AS turn, last_number, last_due, last_value
        FROM valid
        WHERE turn = 1
        UNION ALL
        SELECT e.nro_solic_credito, v.turn, e.last_number + n,
               CASE WHEN e.last_due = last_day(e.last_due)
                    THEN last_day(e.last_due + to_months(n::INT))
                    ELSE (e.last_due + to_months(n::INT))::DATE END,
               round(e.last_value::DECIMAL(20) * (1 + rate))::BIGINT
        FROM ends e
        JOIN valid v ON v.nro_solic_credito = e.nro_solic_credito AND v.turn = e.turn + 1
    ), steps AS (
        SELECT e.*, id_solicitud, rate, unnest(range(1, n + 1)) AS step
        FROM ends e
        JOIN valid v ON v.nro_solic_credito = e.nro_solic_credito AND v.turn = e.turn + 1
    )
    SELECT nro_solic_credito, last_number + step AS nro_cuota, id_solicitud,
           CASE WHEN last_due = last_day(last_due)
                THEN last_day(last_due + to_months(step::INT))
                ELSE (last_due + to_months(step::INT))::DATE END AS fecha_venc_cuota,
           round(last_value::DECIMAL(20) * (1 + rate))::BIGINT AS valor_cuota
    FROM steps
), answers AS (
    SELECT id_solicitud, tipo, tipo_credito,
           coalesce(r.outcome, j.outcome, 'unknown_type') AS outcome,
           coalesce(r.nro_cliente, s.nro_cliente) AS customer,
           coalesce(monto_pesos_todosuma, valor_cuota) AS amount,
           nro_cuota AS last_number, fecha_venc_cuota AS last_due
    FROM (SELECT DISTINCT * FROM solicitud) s
    LEFT JOIN rewarded r USING (id_solicitud)
    LEFT JOIN judged j USING (id_solicitud)
    LEFT JOIN (FROM added QUALIFY nro_cuota = max(nro_cuota) OVER (PARTITION BY id_solicitud))
        USING (id_solicitud)
)
SELECT id_solicitud, tipo, outcome, outcome NOT IN ('inserted', 'accepted') AS refused,
       CASE outcome WHEN 'unknown_product' THEN -20001
                    WHEN 'bad_count' THEN if(tipo_credito = 'HIPOTECARIO', -20002, -20003)
       END AS error_code,
       if(refused, NULL, customer) AS nro_cliente, amount, last_number, last_due
FROM answers

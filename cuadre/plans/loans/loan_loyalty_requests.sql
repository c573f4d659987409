-- The outcome of each reward request, starting from an empty reward table.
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

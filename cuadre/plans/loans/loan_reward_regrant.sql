-- Each reward stored without the loans of late 2025, after removals and the requests of late 2026.
WITH borrowers AS (
    SELECT c.*, nombre AS type_name, is_whole_year,
           (SELECT coalesce(sum(monto_solicitado), 0)::BIGINT FROM credito_cliente l
            WHERE l.nro_cliente = c.nro_cliente AND year(fecha_otorga_cred) = 2025
              AND (is_whole_year OR month(fecha_otorga_cred) < 7)) AS borrowed
    FROM cliente c
    JOIN catalogo ON tabla = 'tipo_cliente' AND codigo = cod_tipo_cliente,
         (VALUES (false), (true)) spans(is_whole_year)
), rewards AS (
    SELECT *, borrowed // 100000 * CASE WHEN (type_name ILIKE '%independ%') IS NOT TRUE THEN 1200
                                        WHEN borrowed <= 1000000 THEN 1300
                                        WHEN borrowed <= 3000000 THEN 1500
                                        ELSE 1750 END AS reward
    FROM borrowers
), typed AS (
    SELECT id_solicitud, fecha_solicitud < DATE '2026-07-01' AS is_early,
           regexp_replace(upper(run_ingresado), '[-. ]', '', 'g') AS bare,
           substr(bare, 1, length(bare) - 1) AS digits, substr(bare, length(bare)) AS mark,
           CASE WHEN regexp_full_match(digits, '[0-9]{1,10}') THEN digits::BIGINT END AS number
    FROM solicitud
    WHERE tipo = 'PREMIO'
), asked AS (
    SELECT number, mark, bool_or(is_early) AS is_removed,
           min(id_solicitud) FILTER (NOT is_early) AS id_solicitud
    FROM typed
    GROUP BY ALL
)
SELECT early.nro_cliente,
       CASE WHEN is_removed AND id_solicitud IS NOT NULL THEN 'regranted'
            WHEN is_removed THEN 'removed'
            WHEN id_solicitud IS NOT NULL THEN 'already_present'
            ELSE 'untouched' END AS status,
       id_solicitud, early.reward AS reward_before,
       CASE status WHEN 'regranted' THEN whole.borrowed WHEN 'removed' THEN NULL
                   ELSE early.borrowed END AS borrowed_after,
       CASE status WHEN 'regranted' THEN whole.reward WHEN 'removed' THEN NULL
                   ELSE early.reward END AS reward_after
FROM rewards early
JOIN rewards whole ON whole.nro_cliente = early.nro_cliente AND whole.is_whole_year
LEFT JOIN asked ON number = early.numrun AND mark = upper(early.dvrun)
WHERE NOT early.is_whole_year

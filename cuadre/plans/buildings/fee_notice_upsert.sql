-- The late notices of May and June 2026 merged into the early ones of May.
WITH bills AS (
    SELECT *, anno_mes_pcgc - CASE WHEN anno_mes_pcgc % 100 = 1 THEN 89 ELSE 1 END AS back_one,
           back_one - CASE WHEN back_one % 100 = 1 THEN 89 ELSE 1 END AS back_two
    FROM gasto_comun
    WHERE anno_mes_pcgc BETWEEN 100000 AND 999999 AND anno_mes_pcgc % 100 BETWEEN 1 AND 12
), paid AS (
    SELECT anno_mes_pcgc, id_edif, nro_depto, min(fecha_carga) < DATE '2026-06-01' AS before_june
    FROM pago_gasto_comun
    GROUP BY 1, 2, 3
), judged AS (
    SELECT b.*,
           CASE WHEN p1.id_edif IS NOT NULL THEN 0 WHEN p2.id_edif IS NOT NULL THEN 1
                ELSE 2 END AS unpaid,
           CASE WHEN p1.before_june THEN 0 WHEN p2.before_june THEN 1 ELSE 2 END AS unpaid_then
    FROM bills b
    LEFT JOIN paid p1
        ON p1.id_edif = b.id_edif AND p1.nro_depto = b.nro_depto AND p1.anno_mes_pcgc = back_one
    LEFT JOIN paid p2
        ON p2.id_edif = b.id_edif AND p2.nro_depto = b.nro_depto AND p2.anno_mes_pcgc = back_two
    WHERE numrun_adm IN (SELECT numrun FROM persona) AND numrun_rpgc IN (SELECT numrun FROM persona)
), sides AS (
    SELECT anno_mes_pcgc, id_edif, nro_depto, nullif(unpaid, 0)::BIGINT * 29509 AS incoming,
           CASE WHEN anno_mes_pcgc = 202605 THEN nullif(unpaid_then, 0)::BIGINT * 29509 END AS held
    FROM judged
    WHERE anno_mes_pcgc IN (202605, 202606)
)
SELECT anno_mes_pcgc, id_edif, nro_depto,
       CASE WHEN held IS NULL THEN 'inserted' WHEN incoming IS NULL THEN 'kept'
            ELSE 'updated' END AS merge_action,
       coalesce(incoming, held) AS valor_multa_pago_cero, held AS previous_fine
FROM sides
WHERE valor_multa_pago_cero IS NOT NULL

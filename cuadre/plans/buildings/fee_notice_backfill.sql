-- The fines of the notices of every billed period.
WITH bills AS (
    SELECT *, anno_mes_pcgc - CASE WHEN anno_mes_pcgc % 100 = 1 THEN 89 ELSE 1 END AS back_one,
           back_one - CASE WHEN back_one % 100 = 1 THEN 89 ELSE 1 END AS back_two
    FROM gasto_comun
    WHERE anno_mes_pcgc BETWEEN 100000 AND 999999 AND anno_mes_pcgc % 100 BETWEEN 1 AND 12
), paid AS (
    SELECT DISTINCT anno_mes_pcgc, id_edif, nro_depto FROM pago_gasto_comun
), judged AS (
    SELECT b.*,
           CASE WHEN p1.id_edif IS NOT NULL THEN 0 WHEN p2.id_edif IS NOT NULL THEN 1
                ELSE 2 END AS unpaid
    FROM bills b
    LEFT JOIN paid p1
        ON p1.id_edif = b.id_edif AND p1.nro_depto = b.nro_depto AND p1.anno_mes_pcgc = back_one
    LEFT JOIN paid p2
        ON p2.id_edif = b.id_edif AND p2.nro_depto = b.nro_depto AND p2.anno_mes_pcgc = back_two
    WHERE numrun_adm IN (SELECT numrun FROM persona) AND numrun_rpgc IN (SELECT numrun FROM persona)
)
SELECT anno_mes_pcgc, id_edif, nro_depto, unpaid AS unpaid_periods,
       unpaid::BIGINT * 29509 AS valor_multa_pago_cero
FROM judged
WHERE unpaid > 0

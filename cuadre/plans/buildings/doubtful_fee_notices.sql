-- Bills whose previous month was neither billed nor paid, or was paid short.
WITH bills AS (
    SELECT *, anno_mes_pcgc - CASE WHEN anno_mes_pcgc % 100 = 1 THEN 89 ELSE 1 END AS back_one,
           back_one - CASE WHEN back_one % 100 = 1 THEN 89 ELSE 1 END AS back_two
    FROM gasto_comun
    WHERE anno_mes_pcgc BETWEEN 100000 AND 999999 AND anno_mes_pcgc % 100 BETWEEN 1 AND 12
), paid AS (
    SELECT anno_mes_pcgc, id_edif, nro_depto, coalesce(sum(monto_cancelado), 0)::BIGINT AS amount
    FROM (SELECT DISTINCT * FROM pago_gasto_comun)
    GROUP BY ALL
)
SELECT b.anno_mes_pcgc, b.id_edif, b.nro_depto,
       CASE WHEN e.id_edif IS NULL AND p.id_edif IS NULL THEN 'fined_unbilled'
            WHEN p.amount < e.monto_total_gc THEN 'short_paid' END AS finding,
       e.monto_total_gc AS previous_billed, p.amount AS previous_paid
FROM bills b
LEFT JOIN gasto_comun e
    ON e.id_edif = b.id_edif AND e.nro_depto = b.nro_depto AND e.anno_mes_pcgc = back_one
LEFT JOIN paid p
    ON p.id_edif = b.id_edif AND p.nro_depto = b.nro_depto AND p.anno_mes_pcgc = back_one
WHERE b.anno_mes_pcgc > (SELECT min(anno_mes_pcgc) FROM bills) AND finding IS NOT NULL

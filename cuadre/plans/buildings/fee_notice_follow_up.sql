-- Each notice as issued on the payments loaded at the time, and what came of it.
WITH bills AS (
    SELECT *, anno_mes_pcgc - if(anno_mes_pcgc % 100 = 1, 89, 1) AS awaited,
           (make_date(anno_mes_pcgc // 100, 1, 1) + to_months((anno_mes_pcgc % 100)::INT))::DATE
               AS issued_on
    FROM gasto_comun
    WHERE anno_mes_pcgc BETWEEN 100000 AND 999999 AND anno_mes_pcgc % 100 BETWEEN 1 AND 12
      AND numrun_adm IN (SELECT numrun FROM persona) AND numrun_rpgc IN (SELECT numrun FROM persona)
)
SELECT b.anno_mes_pcgc, b.id_edif, b.nro_depto, issued_on, min(fecha_cancelacion) AS paid_on,
       CASE WHEN count(p.id_edif) = 0 THEN if(count(e.id_edif) > 0, 'unpaid', 'not_billed')
            WHEN paid_on IS NULL THEN 'paid_undated'
            WHEN paid_on < issued_on THEN 'paid_before_notice'
            WHEN paid_on >= b.fecha_pago_gc THEN 'paid_after_cutoff'
            ELSE 'paid_in_time' END AS outcome
FROM bills b
LEFT JOIN pago_gasto_comun p
    ON p.id_edif = b.id_edif AND p.nro_depto = b.nro_depto AND p.anno_mes_pcgc = awaited
LEFT JOIN gasto_comun e
    ON e.id_edif = b.id_edif AND e.nro_depto = b.nro_depto AND e.anno_mes_pcgc = awaited
GROUP BY b.anno_mes_pcgc, b.id_edif, b.nro_depto, issued_on, b.fecha_pago_gc
HAVING count(*) FILTER (fecha_carga < issued_on) = 0

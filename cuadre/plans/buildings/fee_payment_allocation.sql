-- Each flat's payments applied to its oldest bills first.
WITH bills AS (
    SELECT id_edif, nro_depto, anno_mes_pcgc, monto_total_gc AS amount,
           sum(monto_total_gc) OVER (PARTITION BY id_edif, nro_depto ORDER BY anno_mes_pcgc) AS owed
    FROM gasto_comun
    WHERE monto_total_gc > 0
), payments AS (
    SELECT id_edif, nro_depto, fecha_cancelacion, sum(monto_cancelado) OVER so_far AS paid
    FROM (SELECT DISTINCT * FROM pago_gasto_comun)
    WHERE monto_cancelado > 0 AND fecha_cancelacion IS NOT NULL
    WINDOW so_far AS (PARTITION BY id_edif, nro_depto ORDER BY fecha_cancelacion)
)
SELECT id_edif, nro_depto, anno_mes_pcgc,
       greatest(0, least(amount, coalesce(max(paid), 0) - (owed - amount)))::BIGINT AS covered,
       amount - covered AS outstanding, min(fecha_cancelacion) FILTER (paid >= owed) AS settled_on
FROM bills
LEFT JOIN payments USING (id_edif, nro_depto)
GROUP BY id_edif, nro_depto, anno_mes_pcgc, amount, owed

-- Fees billed and collected per building and period.
WITH paid AS (
    SELECT anno_mes_pcgc, id_edif, nro_depto, coalesce(sum(monto_cancelado), 0)::BIGINT AS amount
    FROM (SELECT DISTINCT * FROM pago_gasto_comun)
    GROUP BY ALL
), periods AS (
    SELECT id_edif, anno_mes_pcgc, count(*) AS bills, count(amount) AS paid_bills,
           coalesce(sum(monto_total_gc), 0)::BIGINT AS billed,
           coalesce(sum(amount), 0)::BIGINT AS collected
    FROM gasto_comun
    LEFT JOIN paid USING (anno_mes_pcgc, id_edif, nro_depto)
    GROUP BY ALL
)
SELECT *, collected / nullif(billed, 0) AS collection_rate,
       (sum(billed - collected) OVER so_far)::BIGINT AS running_shortfall
FROM periods
WINDOW so_far AS (PARTITION BY id_edif ORDER BY anno_mes_pcgc)

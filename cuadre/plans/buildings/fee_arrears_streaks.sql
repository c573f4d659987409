-- Each flat's runs of unpaid bills in consecutive months.
WITH bills AS (
    SELECT *, anno_mes_pcgc - CASE WHEN anno_mes_pcgc % 100 = 1 THEN 89 ELSE 1 END AS back_one,
           back_one - CASE WHEN back_one % 100 = 1 THEN 89 ELSE 1 END AS back_two
    FROM gasto_comun
    WHERE anno_mes_pcgc BETWEEN 100000 AND 999999 AND anno_mes_pcgc % 100 BETWEEN 1 AND 12
), unpaid AS (
    SELECT *, lag(anno_mes_pcgc) OVER flat IS DISTINCT FROM back_one AS starts_anew
    FROM (SELECT *, max(anno_mes_pcgc) OVER (PARTITION BY id_edif, nro_depto) AS latest FROM bills)
    ANTI JOIN pago_gasto_comun USING (anno_mes_pcgc, id_edif, nro_depto)
    WINDOW flat AS (PARTITION BY id_edif, nro_depto ORDER BY anno_mes_pcgc)
), streaks AS (
    SELECT *, max(anno_mes_pcgc) FILTER (starts_anew) OVER flat AS first_period
    FROM unpaid
    WINDOW flat AS (PARTITION BY id_edif, nro_depto ORDER BY anno_mes_pcgc)
)
SELECT id_edif, nro_depto, first_period, max(anno_mes_pcgc) AS last_period,
       count(*) AS unpaid_months, coalesce(sum(monto_total_gc), 0)::BIGINT AS unpaid_amount,
       last_period = max(latest) AS still_open
FROM streaks
GROUP BY 1, 2, 3

-- Each flat's runs of successive bills with the same payer.
WITH paid AS (
    SELECT DISTINCT anno_mes_pcgc, id_edif, nro_depto FROM pago_gasto_comun
), spells AS (
    SELECT g.*, p.id_edif IS NULL AS is_unpaid, max(anno_mes_pcgc) OVER flat AS latest,
           row_number() OVER (flat ORDER BY anno_mes_pcgc)
               - row_number() OVER (payer ORDER BY anno_mes_pcgc) AS spell
    FROM gasto_comun g
    LEFT JOIN paid p USING (anno_mes_pcgc, id_edif, nro_depto)
    WINDOW flat AS (PARTITION BY id_edif, nro_depto),
           payer AS (PARTITION BY id_edif, nro_depto, numrun_rpgc)
)
SELECT id_edif, nro_depto, min(anno_mes_pcgc) AS first_period, max(anno_mes_pcgc) AS last_period,
       numrun_rpgc, count(*) AS bills, count(*) FILTER (is_unpaid) AS unpaid_bills,
       last_period = max(latest) AS is_current
FROM spells
GROUP BY id_edif, nro_depto, numrun_rpgc, spell

-- Each building's expected flats by unpaid periods for twelve months after May 2026.
WITH RECURSIVE bills AS (
    SELECT *, anno_mes_pcgc - CASE WHEN anno_mes_pcgc % 100 = 1 THEN 89 ELSE 1 END AS back_one,
           back_one - CASE WHEN back_one % 100 = 1 THEN 89 ELSE 1 END AS back_two
    FROM gasto_comun
    WHERE anno_mes_pcgc BETWEEN 100000 AND 999999 AND anno_mes_pcgc % 100 BETWEEN 1 AND 12
), paid AS (
    SELECT DISTINCT anno_mes_pcgc, id_edif, nro_depto FROM pago_gasto_comun
), states AS (
    SELECT b.*,
           CASE WHEN p1.id_edif IS NOT NULL THEN 0 WHEN p2.id_edif IS NOT NULL THEN 1
                ELSE 2 END AS unpaid
    FROM bills b
    LEFT JOIN paid p1
        ON p1.id_edif = b.id_edif AND p1.nro_depto = b.nro_depto AND p1.anno_mes_pcgc = back_one
    LEFT JOIN paid p2
        ON p2.id_edif = b.id_edif AND p2.nro_depto = b.nro_depto AND p2.anno_mes_pcgc = back_two
    WHERE b.anno_mes_pcgc BETWEEN 202503 AND 202605
), chances AS (
    SELECT a.id_edif, a.unpaid, b.unpaid AS next_unpaid,
           count(*) / sum(count(*)) OVER (PARTITION BY a.id_edif, a.unpaid) AS chance
    FROM states a
    JOIN states b
        ON b.id_edif = a.id_edif AND b.nro_depto = a.nro_depto AND b.back_one = a.anno_mes_pcgc
    GROUP BY 1, 2, 3
), expected AS (
    SELECT id_edif, 0 AS months_ahead, unpaid, count(*)::DOUBLE AS flats
    FROM states
    WHERE anno_mes_pcgc = 202605
    GROUP BY ALL
    UNION ALL
    SELECT id_edif, months_ahead + 1, coalesce(next_unpaid, unpaid),
           sum(flats * coalesce(chance, 1))
    FROM expected
    LEFT JOIN chances USING (id_edif, unpaid)
    WHERE months_ahead < 12
    GROUP BY 1, 2, 3
)
SELECT id_edif, months_ahead, coalesce(sum(flats) FILTER (unpaid = 0), 0) AS flats_0,
       coalesce(sum(flats) FILTER (unpaid = 1), 0) AS flats_1,
       coalesce(sum(flats) FILTER (unpaid = 2), 0) AS flats_2,
       29509 * (flats_1 + 2 * flats_2) AS expected_fines
FROM expected
WHERE months_ahead > 0
GROUP BY 1, 2

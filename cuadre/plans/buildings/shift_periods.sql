-- The periods that each building's payments name, read as months where valid.
WITH periods AS (
    SELECT id_edif, anno_mes_pcgc, count(*) AS payments,
           regexp_full_match(anno_mes_pcgc::VARCHAR, '[0-9]{4}(0[1-9]|1[0-2])') AS is_valid,
           CASE WHEN is_valid
                THEN make_date(anno_mes_pcgc // 100, anno_mes_pcgc % 100, 1) END AS first_day
    FROM (SELECT DISTINCT * FROM pago_gasto_comun)
    GROUP BY id_edif, anno_mes_pcgc
)
SELECT *, strftime(first_day - INTERVAL 1 MONTH, '%Y%m')::BIGINT AS back_one,
       strftime(first_day - INTERVAL 2 MONTH, '%Y%m')::BIGINT AS back_two,
       strftime(first_day, '%m%Y') AS mes_anno
FROM periods

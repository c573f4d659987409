-- Null keys, copies and conflicting rows under every key.
WITH checked(table_name, key_columns, delivered, versions, unkeyed, conflicting_keys) AS (
    SELECT 'catalogo', 'tabla, codigo', sum(n), sum(v),
           sum(n) FILTER (tabla IS NULL OR codigo IS NULL),
           count(*) FILTER (v > 1)
    FROM (SELECT tabla, codigo, count(*) AS n, count(DISTINCT t) AS v
          FROM catalogo t GROUP BY ALL)
    UNION ALL
    SELECT 'cliente', 'nro_cliente', sum(n), sum(v),
           sum(n) FILTER (nro_cliente IS NULL),
           count(*) FILTER (v > 1)
    FROM (SELECT nro_cliente, count(*) AS n, count(DISTINCT t) AS v
          FROM cliente t GROUP BY ALL)
    UNION ALL
    SELECT 'cliente', 'numrun', sum(n), sum(v),
           sum(n) FILTER (numrun IS NULL),
           count(*) FILTER (v > 1)
    FROM (SELECT numrun, count(*) AS n, count(DISTINCT t) AS v
          FROM cliente t GROUP BY ALL)
    UNION ALL
    SELECT 'credito_cliente', 'nro_solic_credito', sum(n), sum(v),
           sum(n) FILTER (nro_solic_credito IS NULL),
           count(*) FILTER (v > 1)
    FROM (SELECT nro_solic_credito, count(*) AS n, count(DISTINCT t) AS v
          FROM credito_cliente t GROUP BY ALL)
    UNION ALL
    SELECT 'cuota_credito_cliente', 'nro_solic_credito, nro_cuota', sum(n), sum(v),
           sum(n) FILTER (nro_solic_credito IS NULL OR nro_cuota IS NULL),
           count(*) FILTER (v > 1)
    FROM (SELECT nro_solic_credito, nro_cuota, count(*) AS n, count(DISTINCT t) AS v
          FROM cuota_credito_cliente t GROUP BY ALL)
    UNION ALL
    SELECT 'solicitud', 'id_solicitud', sum(n), sum(v),
           sum(n) FILTER (id_solicitud IS NULL),
           count(*) FILTER (v > 1)
    FROM (SELECT id_solicitud, count(*) AS n, count(DISTINCT t) AS v
          FROM solicitud t GROUP BY ALL)
    UNION ALL
    SELECT 'tarjeta_cliente', 'nro_tarjeta', sum(n), sum(v),
           sum(n) FILTER (nro_tarjeta IS NULL),
           count(*) FILTER (v > 1)
    FROM (SELECT nro_tarjeta, count(*) AS n, count(DISTINCT t) AS v
          FROM tarjeta_cliente t GROUP BY ALL)
    UNION ALL
    SELECT 'transaccion_tarjeta_cliente', 'nro_tarjeta, nro_transaccion', sum(n), sum(v),
           sum(n) FILTER (nro_tarjeta IS NULL OR nro_transaccion IS NULL),
           count(*) FILTER (v > 1)
    FROM (SELECT nro_tarjeta, nro_transaccion, count(*) AS n, count(DISTINCT t) AS v
          FROM transaccion_tarjeta_cliente t GROUP BY ALL)
    UNION ALL
    SELECT 'empleado', 'id_emp', sum(n), sum(v),
           sum(n) FILTER (id_emp IS NULL),
           count(*) FILTER (v > 1)
    FROM (SELECT id_emp, count(*) AS n, count(DISTINCT t) AS v
          FROM empleado t GROUP BY ALL)
    UNION ALL
    SELECT 'empleado', 'numrun_emp', sum(n), sum(v),
           sum(n) FILTER (numrun_emp IS NULL),
           count(*) FILTER (v > 1)
    FROM (SELECT numrun_emp, count(*) AS n, count(DISTINCT t) AS v
          FROM empleado t GROUP BY ALL)
    UNION ALL
    SELECT 'persona', 'numrun', sum(n), sum(v),
           sum(n) FILTER (numrun IS NULL),
           count(*) FILTER (v > 1)
    FROM (SELECT numrun, count(*) AS n, count(DISTINCT t) AS v
          FROM persona t GROUP BY ALL)
    UNION ALL
    SELECT 'atencion', 'ate_id', sum(n), sum(v),
           sum(n) FILTER (ate_id IS NULL),
           count(*) FILTER (v > 1)
    FROM (SELECT ate_id, count(*) AS n, count(DISTINCT t) AS v
          FROM atencion t GROUP BY ALL)
    UNION ALL
    SELECT 'gasto_comun', 'anno_mes_pcgc, id_edif, nro_depto', sum(n), sum(v),
           sum(n) FILTER (anno_mes_pcgc IS NULL OR id_edif IS NULL OR nro_depto IS NULL),
           count(*) FILTER (v > 1)
    FROM (SELECT anno_mes_pcgc, id_edif, nro_depto, count(*) AS n, count(DISTINCT t) AS v
          FROM gasto_comun t GROUP BY ALL)
)
SELECT table_name, key_columns, coalesce(delivered, 0)::BIGINT AS row_count,
       coalesce(unkeyed, 0)::BIGINT AS null_keys,
       coalesce(delivered - versions, 0)::BIGINT AS copies, conflicting_keys,
       null_keys = 0 AND conflicting_keys = 0 AND (copies = 0
           OR table_name IN ('solicitud', 'transaccion_tarjeta_cliente', 'atencion')) AS sound
FROM checked

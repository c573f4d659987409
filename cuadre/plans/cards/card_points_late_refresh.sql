-- Customers whose 2025 points changed through rows loaded from 15 January 2026 on.
WITH transactions AS (
    SELECT DISTINCT t.*, k.nombre AS type_name, k.codigo IS NOT NULL AS type_listed
    FROM transaccion_tarjeta_cliente t
    LEFT JOIN catalogo k ON k.tabla = 'tipo_transaccion_tarjeta' AND k.codigo = cod_tptran_tarjeta
), owned AS (
    SELECT t.*, numrun, dvrun, cod_tipo_cliente,
           floor(coalesce(monto_transaccion, 0) / 100000)::BIGINT AS blocks,
           regexp_matches(upper(k.nombre), 'DUE|PENSION|TERCERA') AS earns_bonus
    FROM transactions t
    JOIN tarjeta_cliente USING (nro_tarjeta)
    JOIN cliente USING (numrun)
    JOIN catalogo k ON k.tabla = 'tipo_cliente' AND k.codigo = cod_tipo_cliente
), runs AS (
    SELECT numrun, run, count(*) FILTER (type_listed) AS detail_rows,
           sum(monto_transaccion) AS spent,
           sum(blocks) FILTER (type_listed) * CASE WHEN earns_bonus AND spent >= 900001 THEN 950
                                                   WHEN earns_bonus AND spent >= 700001 THEN 800
                                                   WHEN earns_bonus AND spent >= 500000 THEN 550
                                                   ELSE 250 END AS points
    FROM (SELECT *, 'before' AS run FROM owned WHERE fecha_carga < DATE '2026-01-15'
          UNION ALL
          SELECT *, 'after' FROM owned)
    WHERE year(fecha_transaccion) = 2025
    GROUP BY numrun, run, earns_bonus
)
SELECT numrun,
       coalesce(sum(detail_rows) FILTER (run = 'before'), 0)::BIGINT AS rows_before,
       coalesce(sum(detail_rows) FILTER (run = 'after'), 0)::BIGINT AS rows_after,
       coalesce(sum(points) FILTER (run = 'before'), 0)::BIGINT AS points_before,
       coalesce(sum(points) FILTER (run = 'after'), 0)::BIGINT AS points_after
FROM runs
GROUP BY numrun
HAVING rows_before <> rows_after OR points_before <> points_after

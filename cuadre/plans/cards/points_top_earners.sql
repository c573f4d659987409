-- The ten customers of each type with most base points in each month.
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
), earners AS (
    SELECT (year(fecha_transaccion) * 100 + month(fecha_transaccion))::INT AS year_month,
           cod_tipo_cliente, numrun, sum(blocks * 250)::BIGINT AS base_points,
           count(*) AS transactions
    FROM owned
    WHERE fecha_transaccion IS NOT NULL
    GROUP BY ALL
)
SELECT year_month, cod_tipo_cliente, (row_number() OVER ranking)::INT AS place,
       numrun, base_points, transactions
FROM earners
WHERE base_points > 0
WINDOW ranking AS (PARTITION BY year_month, cod_tipo_cliente ORDER BY base_points DESC, numrun)
QUALIFY place <= 10

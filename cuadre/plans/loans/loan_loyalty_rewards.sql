-- Each customer's reward on the loans granted in 2025.
WITH borrowers AS (
    SELECT c.*, nombre AS type_name,
           (SELECT coalesce(sum(monto_solicitado), 0)::BIGINT FROM credito_cliente l
            WHERE l.nro_cliente = c.nro_cliente AND year(fecha_otorga_cred) = 2025) AS borrowed
    FROM cliente c
    JOIN catalogo ON tabla = 'tipo_cliente' AND codigo = cod_tipo_cliente
), rewards AS (
    SELECT *, borrowed // 100000 * CASE WHEN (type_name ILIKE '%independ%') IS NOT TRUE THEN 1200
                                        WHEN borrowed <= 1000000 THEN 1300
                                        WHEN borrowed <= 3000000 THEN 1500
                                        ELSE 1750 END AS reward
    FROM borrowers
)
SELECT nro_cliente,
       concat(CASE WHEN length(numrun::VARCHAR) BETWEEN 7 AND 9
                   THEN replace(format('{:,}', numrun), ',', '.') ELSE numrun::VARCHAR END,
              '-', upper(dvrun)) AS run_cliente,
       nullif(substr(upper(trim(concat(pnombre, ' ', snombre, ' ', appaterno, ' ', apmaterno),
                                ' ')), 1, 50), '') AS nombre_cliente,
       substr(type_name, 1, 30) AS tipo_cliente, borrowed AS monto_solic_creditos,
       reward AS monto_pesos_todosuma
FROM rewards

-- What the reward table shows after each stopped run. The second publishes nothing.
WITH customers AS (
    SELECT nro_cliente
    FROM cliente
    JOIN catalogo ON tabla = 'tipo_cliente' AND codigo = cod_tipo_cliente
), runs(run_year, stopped, shown_year) AS (
    VALUES (2025, 'just after the release', 2024), (2026, 'just before the release', 2024),
           (2027, 'just after the release', 2026)
)
SELECT run_year, stopped, (SELECT count(*) FROM customers) AS customers,
       (SELECT coalesce(sum(monto_solicitado), 0)::BIGINT
        FROM credito_cliente
        JOIN customers USING (nro_cliente)
        WHERE year(fecha_otorga_cred) = shown_year) AS borrowed
FROM runs

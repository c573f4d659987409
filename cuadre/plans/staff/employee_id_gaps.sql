-- Runs of expected employee ids that would get no login.
WITH missing AS (
    SELECT id, id_emp, id - 10 * row_number() OVER (ORDER BY id) AS run
    FROM (SELECT unnest(generate_series(100, max(id_emp), 10)) AS id FROM empleado)
    LEFT JOIN empleado ON id_emp = id
    LEFT JOIN catalogo ON tabla = 'estado_civil' AND codigo = id_estado_civil
    WHERE codigo IS NULL
)
SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS missing_ids,
       count(id_emp) AS without_status
FROM missing
GROUP BY run

-- Each unit's busiest doctors per year.
WITH workloads AS (
    SELECT year(fecha_atencion)::INT AS visit_year, med_run, count(DISTINCT ate_id) AS seen
    FROM atencion
    WHERE fecha_atencion IS NOT NULL
    GROUP BY ALL
), doctor_years AS (
    SELECT numrun_emp AS med_run, uni_id,
           unnest((SELECT list(DISTINCT visit_year) FROM workloads)) AS visit_year
    FROM empleado
    JOIN catalogo ON tabla = 'unidad' AND codigo = uni_id
)
SELECT visit_year, med_run, uni_id, seen AS visits, count(*) OVER unit AS unit_doctors,
       count(*) FILTER (seen IS NULL) OVER unit AS idle_doctors,
       (sum(seen) OVER unit)::BIGINT AS unit_visits, clinic_max
FROM doctor_years
LEFT JOIN workloads USING (visit_year, med_run)
JOIN (SELECT visit_year, max(seen) AS clinic_max FROM workloads GROUP BY 1) USING (visit_year)
WINDOW unit AS (PARTITION BY visit_year, uni_id)
QUALIFY seen = max(seen) OVER unit

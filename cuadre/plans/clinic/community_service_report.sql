-- Postings by unit and by the surname of the doctor that their formatted RUN finds.
WITH units AS (
    SELECT k.codigo AS uni_id,
           CASE WHEN fix.codigo IS NULL THEN k.nombre ELSE fix.nombre END AS name,
           translate(upper(trim(name, ' ')),
                     'ÁÀÄÂÉÈËÊÍÌÏÎÓÒÖÔÚÙÜÛÑ', 'AAAAEEEEIIIIOOOOUUUUN') AS name_key
    FROM catalogo k
    LEFT JOIN catalogo fix ON fix.tabla = 'correccion_unidad' AND fix.codigo = k.codigo
    WHERE k.tabla = 'unidad'
), workloads AS (
    SELECT med_run, count(DISTINCT ate_id) AS seen
    FROM atencion
    WHERE year(fecha_atencion) = 2025
    GROUP BY med_run
), posted AS (
    SELECT e.*, substr(name, 1, 50) AS unidad, name_key, coalesce(seen, 0) AS visits,
           lpad(numrun_emp::VARCHAR, 8, '0') AS digits,
           concat(digits[1:2], '.', digits[3:5], '.', digits[6:8], '-', dvrun_emp) AS run_medico
    FROM empleado e
    JOIN units USING (uni_id)
    LEFT JOIN workloads ON med_run = numrun_emp
    WHERE visits < (SELECT max(seen) FROM workloads)
), found AS (
    SELECT p.numrun_emp AS med_run, run_medico, unidad, nullif(d.appaterno_emp, '') AS apaterno
    FROM posted p
    JOIN empleado d ON d.numrun_emp = try_cast(digits AS BIGINT) AND d.uni_id IS NOT NULL
)
SELECT row_number() OVER (ORDER BY unidad NULLS LAST, apaterno NULLS LAST, med_run) AS line_no, *
FROM found

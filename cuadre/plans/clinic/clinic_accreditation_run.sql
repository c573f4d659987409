-- Row counts and control totals of the three outputs of the 2026 accreditation.
WITH words AS (
    SELECT 'apaterno' AS column_name, unnest(['Muñoz', 'Peña', 'Ormeño', 'Guiñez']) AS word
    UNION ALL
    SELECT 'amaterno', unnest(['Acuña', 'Ormeño', 'Muñoz', 'Peña'])
    UNION ALL
    SELECT 'snombre', 'Ormeño'
), changes AS (
    SELECT k.tabla AS table_name, k.codigo AS row_key, 'nombre' AS column_name,
           k.nombre AS old_value, fix.nombre AS new_value
    FROM catalogo k
    JOIN catalogo fix ON fix.tabla = 'correccion_' || k.tabla AND fix.codigo = k.codigo
    WHERE k.tabla IN ('especialidad', 'cargo', 'unidad') AND k.nombre IS DISTINCT FROM fix.nombre
    UNION ALL
    SELECT 'persona', numrun, column_name, cell, word
    FROM persona UNPIVOT (cell FOR column_name IN (snombre, apaterno, amaterno))
    JOIN words USING (column_name)
    WHERE cell = replace(word, 'ñ', chr(65533))
), specialties AS (
    SELECT k.codigo AS esp_id,
           CASE WHEN fix.codigo IS NULL THEN k.nombre ELSE fix.nombre END AS name,
           translate(upper(trim(name, ' ')),
                     'ÁÀÄÂÉÈËÊÍÌÏÎÓÒÖÔÚÙÜÛÑ', 'AAAAEEEEIIIIOOOOUUUUN') AS name_key
    FROM catalogo k
    LEFT JOIN catalogo fix ON fix.tabla = 'correccion_especialidad' AND fix.codigo = k.codigo
    WHERE k.tabla = 'especialidad'
), late AS (
    SELECT a.*, p.*, name, fecha_pago::DATE - fecha_venc_pago::DATE AS overdue,
           CASE WHEN name_key = 'MEDICINA GENERAL' THEN 1100
                WHEN name_key IN ('CIRUGIA GENERAL', 'DERMATOLOGIA') THEN 1200
                WHEN name_key = 'ORTOPEDIA Y TRAUMATOLOGIA' THEN 1300
                WHEN name_key IN ('INMUNOLOGIA', 'OTORRINOLARINGOLOGIA') THEN 1700
                WHEN name_key IN ('FISIATRIA', 'MEDICINA INTERNA') THEN 1900
                WHEN name_key = 'PSIQUIATRIA ADULTOS' THEN 2000
                WHEN name_key IN ('CIRUGIA DIGESTIVA', 'REUMATOLOGIA') THEN 2300
                ELSE 0 END AS daily_rate,
           (SELECT coalesce(round(max(porcentaje)), 0) FROM catalogo
            WHERE tabla = 'porc_descto_3ra_edad' AND porcentaje > 0
              AND 2025 - year(fecha_nacimiento) BETWEEN desde AND hasta) AS discount
    FROM (SELECT DISTINCT * FROM atencion) a
    JOIN persona p ON numrun = pac_run
    JOIN specialties USING (esp_id)
    WHERE year(fecha_venc_pago) = 2025 AND overdue > 0
), units AS (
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
)
SELECT 'text_changes' AS output_name, 2025 AS report_year, count(*) AS row_count,
       count(DISTINCT (table_name, row_key)) AS control_total
FROM changes
UNION ALL
SELECT 'pago_moroso', 2025, count(*),
       coalesce(sum(round(overdue * daily_rate * (100 - discount) * 0.01)), 0)::BIGINT
FROM late
UNION ALL
SELECT 'medico_servicio_comunidad', 2025, count(*), coalesce(sum(least(visits, 99)), 0)::BIGINT
FROM posted

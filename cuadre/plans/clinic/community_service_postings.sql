-- Where each doctor below the highest workload of 2025 is posted.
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
)
SELECT numrun_emp AS med_run, unidad, least(visits, 99) AS total_aten_medicas,
       CASE WHEN name_key IN ('ATENCION ADULTO', 'ATENCION AMBULATORIA')
              OR name_key IN ('ATENCION URGENCIA', 'CIRUGIA', 'CIRUGIA PLASTICA',
                              'TRAUMATOLOGIA ADULTO') AND visits <= 3
                THEN 'Servicio de Atención Primaria de Urgencia (SAPU)'
            WHEN name_key IN ('CARDIOLOGIA', 'ONCOLOGICA', 'PACIENTE CRITICO', 'ATENCION URGENCIA',
                              'CIRUGIA', 'CIRUGIA PLASTICA', 'TRAUMATOLOGIA ADULTO')
                THEN 'Hospitales del área de la Salud Pública'
            WHEN name_key = 'PSIQUIATRIA Y SALUD MENTAL' THEN 'Centros de Salud Familiar (CESFAM)'
            ELSE 'Consultorios Generales' END AS destinacion
FROM posted

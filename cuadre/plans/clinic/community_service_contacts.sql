-- The RUN, name and e-mail address of each posted doctor.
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
), spelled AS (
    SELECT *, string_split(translate(upper(trim(appaterno_emp, ' ')),
                                     'ÁÀÄÂÉÈËÊÍÌÏÎÓÒÖÔÚÙÜÛÑ', 'AAAAEEEEIIIIOOOOUUUUN'), '') AS s
    FROM posted
)
SELECT numrun_emp AS med_run, run_medico,
       concat(trim(pnombre_emp, ' '), ' ', trim(snombre_emp, ' '), ' ',
              trim(appaterno_emp, ' '), ' ', trim(apmaterno_emp, ' '))[1:50] AS nombre_medico,
       concat(name_key[1:2], lower(concat(s[-3], s[-2])),
              lpad((telefono % 10000000)::VARCHAR, 7, '0'),
              '@medicocktk.cl') AS correo_institucional
FROM spelled

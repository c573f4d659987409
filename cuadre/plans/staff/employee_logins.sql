-- Each employee's user name and initial key on 15 January 2026.
WITH staff AS (
    SELECT e.*, translate(upper(nombre), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS status,
           CASE WHEN fecha_contrato > DATE '2026-01-15' THEN 0
                ELSE date_sub('year', fecha_contrato, DATE '2026-01-15') END AS served,
           concat(lower(nombre[1]), upper(pnombre_emp[1:3]), nullif(length(pnombre_emp), 0), '*',
                  sueldo_base % 10, dvrun_emp, served,
                  CASE WHEN served < 10 THEN 'X' END) AS nombre_usuario
    FROM empleado e
    JOIN catalogo ON tabla = 'estado_civil' AND codigo = id_estado_civil
), lettered AS (
    SELECT *, string_split(appaterno_emp, '') AS s,
           CASE WHEN status LIKE '%CASAD%' OR (status LIKE '%ACUERDO%' AND status LIKE '%UNION%')
                    THEN concat(s[1], s[2])
                WHEN regexp_matches(status, 'DIVOR|SOLTER') THEN concat(s[1], s[-1])
                WHEN status LIKE '%VIUD%' THEN concat(s[-3], s[-2])
                WHEN status LIKE '%SEPAR%' THEN s[-2] || s[-1]
                ELSE concat(s[1], s[2]) END AS letters
    FROM staff
)
SELECT id_emp, numrun_emp, nullif(dvrun_emp, '') AS dvrun_emp,
       concat(trim(pnombre_emp, ' '), ' ', trim(snombre_emp, ' '), ' ',
              trim(appaterno_emp, ' '), ' ', trim(apmaterno_emp, ' ')) AS nombre_empleado,
       nombre_usuario,
       concat(substr(numrun_emp::VARCHAR, 3, 1), year(fecha_nac) + 2,
              lpad(((sueldo_base - 1) % 1000)::VARCHAR, 3, '0'), lower(letters), id_emp,
              '012026') AS clave_usuario
FROM lettered

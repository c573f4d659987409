-- Employees whose user names are equal but for case.
WITH staff AS (
    SELECT e.*, translate(upper(nombre), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS status,
           CASE WHEN fecha_contrato > DATE '2026-01-15' THEN 0
                ELSE date_sub('year', fecha_contrato, DATE '2026-01-15') END AS served,
           concat(lower(nombre[1]), upper(pnombre_emp[1:3]), nullif(length(pnombre_emp), 0), '*',
                  sueldo_base % 10, dvrun_emp, served,
                  CASE WHEN served < 10 THEN 'X' END) AS nombre_usuario
    FROM empleado e
    JOIN catalogo ON tabla = 'estado_civil' AND codigo = id_estado_civil
)
SELECT id_emp, nombre_usuario, count(*) OVER same_name AS holders,
       row_number() OVER (same_name ORDER BY id_emp) AS holder_rank
FROM staff
WINDOW same_name AS (PARTITION BY upper(nombre_usuario))
QUALIFY holders > 1

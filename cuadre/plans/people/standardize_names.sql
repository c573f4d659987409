-- Everyone's full name in the three styles.
WITH registers(register, numrun, mark, given, middle, paternal, maternal) AS (
    SELECT 'cliente', numrun, dvrun, pnombre, snombre, appaterno, apmaterno FROM cliente
    UNION ALL
    SELECT 'empleado', numrun_emp, dvrun_emp, pnombre_emp, snombre_emp, appaterno_emp, apmaterno_emp
    FROM empleado
    UNION ALL
    SELECT 'persona', numrun, dv_run, pnombre, snombre, apaterno, amaterno FROM persona
)
SELECT register, numrun,
       nullif(upper(trim(concat(given, ' ', middle, ' ', paternal, ' ', maternal), ' ')),
              '') AS name_upper,
       concat(trim(given, ' '), ' ', trim(middle, ' '), ' ',
              trim(paternal, ' '), ' ', trim(maternal, ' ')) AS name_trim_parts,
       nullif(trim(concat(given, ' ', nullif(middle, '') || ' ', paternal, ' ', maternal), ' '),
              '') AS name_compact
FROM registers

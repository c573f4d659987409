-- The fields on which the registers disagree about a RUN.
WITH registers(register, numrun, mark, given, middle, paternal, maternal) AS (
    SELECT 'cliente', numrun, dvrun, pnombre, snombre, appaterno, apmaterno FROM cliente
    UNION ALL
    SELECT 'empleado', numrun_emp, dvrun_emp, pnombre_emp, snombre_emp, appaterno_emp, apmaterno_emp
    FROM empleado
    UNION ALL
    SELECT 'persona', numrun, dv_run, pnombre, snombre, apaterno, amaterno FROM persona
), cells AS (
    SELECT register, numrun,
           unnest(['check', 'first', 'middle', 'paternal', 'maternal']) AS field_name,
           unnest([mark, given, middle, paternal, maternal]) AS cell
    FROM registers
)
SELECT numrun, field_name, max(cell) FILTER (register = 'cliente') AS in_cliente,
       max(cell) FILTER (register = 'empleado') AS in_empleado,
       max(cell) FILTER (register = 'persona') AS in_persona
FROM cells
GROUP BY numrun, field_name
HAVING count(DISTINCT nullif(translate(upper(trim(cell, ' ')),
                                       'ÁÀÄÂÉÈËÊÍÌÏÎÓÒÖÔÚÙÜÛÑ', 'AAAAEEEEIIIIOOOOUUUUN'), '')) > 1

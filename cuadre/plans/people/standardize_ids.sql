-- Everyone's RUN in the three dotted styles.
WITH registers(register, numrun, mark, given, middle, paternal, maternal) AS (
    SELECT 'cliente', numrun, dvrun, pnombre, snombre, appaterno, apmaterno FROM cliente
    UNION ALL
    SELECT 'empleado', numrun_emp, dvrun_emp, pnombre_emp, snombre_emp, appaterno_emp, apmaterno_emp
    FROM empleado
    UNION ALL
    SELECT 'persona', numrun, dv_run, pnombre, snombre, apaterno, amaterno FROM persona
), spelled AS (
    SELECT *, numrun::VARCHAR AS digits, lpad(digits, 8, '0') AS eight,
           replace(format('{:,}', numrun), ',', '.') AS dotted
    FROM registers
)
SELECT register, numrun,
       concat(CASE WHEN length(digits) BETWEEN 7 AND 9 THEN dotted ELSE digits END,
              '-', upper(mark)) AS run_by_length,
       concat(eight[1:2], '.', eight[3:5], '.', eight[6:8], '-', mark) AS run_padded,
       concat(dotted, '-', mark) AS run_grouped
FROM spelled

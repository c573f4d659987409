-- Every spelling of a paternal surname with its match keys.
WITH registers(register, numrun, mark, given, middle, paternal, maternal) AS (
    SELECT 'cliente', numrun, dvrun, pnombre, snombre, appaterno, apmaterno FROM cliente
    UNION ALL
    SELECT 'empleado', numrun_emp, dvrun_emp, pnombre_emp, snombre_emp, appaterno_emp, apmaterno_emp
    FROM empleado
    UNION ALL
    SELECT 'persona', numrun, dv_run, pnombre, snombre, apaterno, amaterno FROM persona
), spellings AS (
    SELECT paternal AS spelling,
           translate(upper(trim(paternal, ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS short_key,
           translate(upper(trim(paternal, ' ')),
                     'ÁÀÄÂÉÈËÊÍÌÏÎÓÒÖÔÚÙÜÛÑ', 'AAAAEEEEIIIIOOOOUUUUN') AS full_key,
           count(*) AS occurrences
    FROM registers
    WHERE trim(paternal, ' ') <> ''
    GROUP BY paternal
)
SELECT *, count(*) OVER same_key AS key_spellings,
       (sum(occurrences) OVER same_key)::BIGINT AS key_occurrences
FROM spellings
WINDOW same_key AS (PARTITION BY full_key)

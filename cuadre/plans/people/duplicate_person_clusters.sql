-- Chains of people who agree on four of birth date and the four names.
WITH RECURSIVE cells AS (
    SELECT numrun, unnest([1, 2, 3, 4, 5]) AS field,
           unnest([fecha_nacimiento::VARCHAR, pnombre, snombre, apaterno, amaterno]) AS cell
    FROM persona
), compared AS (
    SELECT numrun, field,
           nullif(translate(upper(trim(cell, ' ')),
                            'ÁÀÄÂÉÈËÊÍÌÏÎÓÒÖÔÚÙÜÛÑ', 'AAAAEEEEIIIIOOOOUUUUN'), '') AS cell_key
    FROM cells
), links AS (
    SELECT a.numrun, b.numrun AS other
    FROM compared a
    JOIN compared b USING (field, cell_key)
    GROUP BY ALL
    HAVING count(*) >= 4
), reached AS (
    SELECT numrun, numrun AS other FROM persona
    UNION
    SELECT r.numrun, l.other FROM reached r JOIN links l ON l.numrun = r.other
)
SELECT numrun, min(other) AS cluster_id, count(*) OVER (PARTITION BY min(other)) AS cluster_size
FROM reached
GROUP BY numrun

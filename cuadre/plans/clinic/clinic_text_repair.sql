-- Every cell that the text repair changes.
WITH words AS (
    SELECT 'apaterno' AS column_name, unnest(['Muñoz', 'Peña', 'Ormeño', 'Guiñez']) AS word
    UNION ALL
    SELECT 'amaterno', unnest(['Acuña', 'Ormeño', 'Muñoz', 'Peña'])
    UNION ALL
    SELECT 'snombre', 'Ormeño'
)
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

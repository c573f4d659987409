-- Nulls, blanks, damaged text and longest value of every source column.
WITH declared(table_name, column_name, column_type) AS (
    SELECT 'catalogo', column_name, column_type
    FROM (DESCRIBE catalogo)
    UNION ALL
    SELECT 'cliente', column_name, column_type
    FROM (DESCRIBE cliente)
    UNION ALL
    SELECT 'credito_cliente', column_name, column_type
    FROM (DESCRIBE credito_cliente)
    UNION ALL
    SELECT 'cuota_credito_cliente', column_name, column_type
    FROM (DESCRIBE cuota_credito_cliente)
    UNION ALL
    SELECT 'solicitud', column_name, column_type
    FROM (DESCRIBE solicitud)
    UNION ALL
    SELECT 'tarjeta_cliente', column_name, column_type
    FROM (DESCRIBE tarjeta_cliente)
    UNION ALL
    SELECT 'transaccion_tarjeta_cliente', column_name, column_type
    FROM (DESCRIBE transaccion_tarjeta_cliente)
    UNION ALL
    SELECT 'empleado', column_name, column_type
    FROM (DESCRIBE empleado)
    UNION ALL
    SELECT 'persona', column_name, column_type
    FROM (DESCRIBE persona)
    UNION ALL
    SELECT 'atencion', column_name, column_type
    FROM (DESCRIBE atencion)
    UNION ALL
    SELECT 'gasto_comun', column_name, column_type
    FROM (DESCRIBE gasto_comun)
    UNION ALL
    SELECT 'pago_gasto_comun', column_name, column_type
    FROM (DESCRIBE pago_gasto_comun)
), cells(table_name, column_name, cell) AS (
    SELECT 'catalogo', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM catalogo)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cliente', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM cliente)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'credito_cliente', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM credito_cliente)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cuota_credito_cliente', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM cuota_credito_cliente)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'solicitud', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM solicitud)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'tarjeta_cliente', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM tarjeta_cliente)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'transaccion_tarjeta_cliente', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM transaccion_tarjeta_cliente)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'empleado', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM empleado)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'persona', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM persona)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'atencion', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM atencion)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'gasto_comun', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM gasto_comun)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pago_gasto_comun', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM pago_gasto_comun)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
       row_count - count(cell) AS null_count,
       CASE WHEN is_text THEN count(*) FILTER (trim(cell, ' ') = '') END AS blank_count,
       CASE WHEN is_text THEN count(*) FILTER (contains(cell, chr(65533))) END AS damaged_count,
       CASE WHEN is_text THEN coalesce(max(length(cell)), 0) END AS max_length
FROM (SELECT *, column_type = 'VARCHAR' AS is_text FROM declared)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text

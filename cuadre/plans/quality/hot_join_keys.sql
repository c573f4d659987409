-- The join keys with more than a hundredth of their table.
WITH cells(table_name, column_name, join_key) AS (
    SELECT 'credito_cliente', 'nro_cliente', nro_cliente FROM credito_cliente
    UNION ALL SELECT 'cuota_credito_cliente', 'nro_solic_credito', nro_solic_credito
        FROM cuota_credito_cliente
    UNION ALL SELECT 'tarjeta_cliente', 'numrun', numrun FROM tarjeta_cliente
    UNION ALL SELECT 'transaccion_tarjeta_cliente', 'nro_tarjeta', nro_tarjeta
        FROM transaccion_tarjeta_cliente
    UNION ALL SELECT 'atencion', 'pac_run', pac_run FROM atencion
    UNION ALL SELECT 'atencion', 'med_run', med_run FROM atencion
    UNION ALL SELECT 'gasto_comun', 'numrun_adm', numrun_adm FROM gasto_comun
    UNION ALL SELECT 'gasto_comun', 'numrun_rpgc', numrun_rpgc FROM gasto_comun
), counts AS (
    SELECT *, count(*) AS key_rows FROM cells GROUP BY ALL
)
SELECT *, (sum(key_rows) OVER (PARTITION BY table_name, column_name))::BIGINT AS table_rows,
       (key_rows * 100 + table_rows - 1) // table_rows AS pieces
FROM counts
QUALIFY key_rows * 100 > table_rows

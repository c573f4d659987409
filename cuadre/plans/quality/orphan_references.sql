-- Null and unknown values of every foreign key.
WITH pointers(table_name, column_name, row_count, filled, orphans) AS (
    SELECT 'credito_cliente', 'nro_cliente', count(*), count(nro_cliente),
           list(nro_cliente) FILTER (nro_cliente IS NOT NULL AND nro_cliente
               NOT IN (SELECT nro_cliente FROM cliente))
    FROM (SELECT DISTINCT * FROM credito_cliente)
    UNION ALL
    SELECT 'tarjeta_cliente', 'numrun', count(*), count(numrun),
           list(numrun) FILTER (numrun IS NOT NULL AND numrun
               NOT IN (SELECT numrun FROM cliente))
    FROM (SELECT DISTINCT * FROM tarjeta_cliente)
    UNION ALL
    SELECT 'cuota_credito_cliente', 'nro_solic_credito', count(*), count(nro_solic_credito),
           list(nro_solic_credito) FILTER (nro_solic_credito IS NOT NULL AND nro_solic_credito
               NOT IN (SELECT nro_solic_credito FROM credito_cliente))
    FROM (SELECT DISTINCT * FROM cuota_credito_cliente)
    UNION ALL
    SELECT 'transaccion_tarjeta_cliente', 'nro_tarjeta', count(*), count(nro_tarjeta),
           list(nro_tarjeta) FILTER (nro_tarjeta IS NOT NULL AND nro_tarjeta
               NOT IN (SELECT nro_tarjeta FROM tarjeta_cliente))
    FROM (SELECT DISTINCT * FROM transaccion_tarjeta_cliente)
    UNION ALL
    SELECT 'atencion', 'pac_run', count(*), count(pac_run),
           list(pac_run) FILTER (pac_run IS NOT NULL AND pac_run
               NOT IN (SELECT numrun FROM persona))
    FROM (SELECT DISTINCT * FROM atencion)
    UNION ALL
    SELECT 'gasto_comun', 'numrun_adm', count(*), count(numrun_adm),
           list(numrun_adm) FILTER (numrun_adm IS NOT NULL AND numrun_adm
               NOT IN (SELECT numrun FROM persona))
    FROM (SELECT DISTINCT * FROM gasto_comun)
    UNION ALL
    SELECT 'gasto_comun', 'numrun_rpgc', count(*), count(numrun_rpgc),
           list(numrun_rpgc) FILTER (numrun_rpgc IS NOT NULL AND numrun_rpgc
               NOT IN (SELECT numrun FROM persona))
    FROM (SELECT DISTINCT * FROM gasto_comun)
    UNION ALL
    SELECT 'atencion', 'med_run', count(*), count(med_run),
           list(med_run) FILTER (med_run IS NOT NULL AND med_run
               NOT IN (SELECT numrun_emp FROM empleado))
    FROM (SELECT DISTINCT * FROM atencion)
    UNION ALL
    SELECT 'cliente', 'cod_tipo_cliente', count(*), count(cod_tipo_cliente),
           list(cod_tipo_cliente) FILTER (cod_tipo_cliente IS NOT NULL AND cod_tipo_cliente
               NOT IN (SELECT codigo FROM catalogo WHERE tabla = 'tipo_cliente'))
    FROM (SELECT DISTINCT * FROM cliente)
    UNION ALL
    SELECT 'credito_cliente', 'cod_credito', count(*), count(cod_credito),
           list(cod_credito) FILTER (cod_credito IS NOT NULL AND cod_credito
               NOT IN (SELECT codigo FROM catalogo WHERE tabla = 'credito'))
    FROM (SELECT DISTINCT * FROM credito_cliente)
    UNION ALL
    SELECT 'transaccion_tarjeta_cliente', 'cod_tptran_tarjeta', count(*), count(cod_tptran_tarjeta),
           list(cod_tptran_tarjeta) FILTER (cod_tptran_tarjeta IS NOT NULL AND cod_tptran_tarjeta
               NOT IN (SELECT codigo FROM catalogo WHERE tabla = 'tipo_transaccion_tarjeta'))
    FROM (SELECT DISTINCT * FROM transaccion_tarjeta_cliente)
    UNION ALL
    SELECT 'empleado', 'id_estado_civil', count(*), count(id_estado_civil),
           list(id_estado_civil) FILTER (id_estado_civil IS NOT NULL AND id_estado_civil
               NOT IN (SELECT codigo FROM catalogo WHERE tabla = 'estado_civil'))
    FROM (SELECT DISTINCT * FROM empleado)
    UNION ALL
    SELECT 'empleado', 'uni_id', count(*), count(uni_id),
           list(uni_id) FILTER (uni_id IS NOT NULL AND uni_id
               NOT IN (SELECT codigo FROM catalogo WHERE tabla = 'unidad'))
    FROM (SELECT DISTINCT * FROM empleado)
    UNION ALL
    SELECT 'atencion', 'esp_id', count(*), count(esp_id),
           list(esp_id) FILTER (esp_id IS NOT NULL AND esp_id
               NOT IN (SELECT codigo FROM catalogo WHERE tabla = 'especialidad'))
    FROM (SELECT DISTINCT * FROM atencion)
)
SELECT table_name, column_name, row_count, row_count - filled AS null_rows,
       coalesce(len(orphans), 0) AS orphan_rows,
       coalesce(len(list_distinct(orphans)), 0) AS orphan_values
FROM pointers

-- Bills due in 2025 and paid late that get no fine above 0.
WITH specialties AS (
    SELECT k.codigo AS esp_id,
           CASE WHEN fix.codigo IS NULL THEN k.nombre ELSE fix.nombre END AS name,
           translate(upper(trim(name, ' ')),
                     'ÁÀÄÂÉÈËÊÍÌÏÎÓÒÖÔÚÙÜÛÑ', 'AAAAEEEEIIIIOOOOUUUUN') AS name_key
    FROM catalogo k
    LEFT JOIN catalogo fix ON fix.tabla = 'correccion_especialidad' AND fix.codigo = k.codigo
    WHERE k.tabla = 'especialidad'
)
SELECT DISTINCT ate_id, pac_run, esp_id,
       (fecha_pago::DATE - fecha_venc_pago::DATE)::INT AS days_late,
       CASE WHEN numrun IS NULL THEN 'unknown_patient'
            WHEN s.esp_id IS NULL THEN 'unlisted_specialty'
            WHEN coalesce(name_key, '') NOT IN (
                'MEDICINA GENERAL', 'CIRUGIA GENERAL', 'DERMATOLOGIA', 'ORTOPEDIA Y TRAUMATOLOGIA',
                'INMUNOLOGIA', 'OTORRINOLARINGOLOGIA', 'FISIATRIA', 'MEDICINA INTERNA',
                'PSIQUIATRIA ADULTOS', 'CIRUGIA DIGESTIVA', 'REUMATOLOGIA') THEN 'no_daily_rate'
            WHEN EXISTS (FROM catalogo
                         WHERE tabla = 'porc_descto_3ra_edad' AND porcentaje >= 99.5
                           AND 2025 - year(fecha_nacimiento) BETWEEN desde AND hasta)
                THEN 'full_discount'
       END AS reason
FROM atencion
LEFT JOIN persona ON numrun = pac_run
LEFT JOIN specialties s USING (esp_id)
WHERE year(fecha_venc_pago) = 2025 AND days_late > 0 AND reason IS NOT NULL

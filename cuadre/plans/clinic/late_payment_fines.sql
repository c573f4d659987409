-- The fine on each bill due in 2025 that was paid late.
WITH specialties AS (
    SELECT k.codigo AS esp_id,
           CASE WHEN fix.codigo IS NULL THEN k.nombre ELSE fix.nombre END AS name,
           translate(upper(trim(name, ' ')),
                     'ÁÀÄÂÉÈËÊÍÌÏÎÓÒÖÔÚÙÜÛÑ', 'AAAAEEEEIIIIOOOOUUUUN') AS name_key
    FROM catalogo k
    LEFT JOIN catalogo fix ON fix.tabla = 'correccion_especialidad' AND fix.codigo = k.codigo
    WHERE k.tabla = 'especialidad'
), late AS (
    SELECT a.*, p.*, name, fecha_pago::DATE - fecha_venc_pago::DATE AS overdue,
           CASE WHEN name_key = 'MEDICINA GENERAL' THEN 1100
                WHEN name_key IN ('CIRUGIA GENERAL', 'DERMATOLOGIA') THEN 1200
                WHEN name_key = 'ORTOPEDIA Y TRAUMATOLOGIA' THEN 1300
                WHEN name_key IN ('INMUNOLOGIA', 'OTORRINOLARINGOLOGIA') THEN 1700
                WHEN name_key IN ('FISIATRIA', 'MEDICINA INTERNA') THEN 1900
                WHEN name_key = 'PSIQUIATRIA ADULTOS' THEN 2000
                WHEN name_key IN ('CIRUGIA DIGESTIVA', 'REUMATOLOGIA') THEN 2300
                ELSE 0 END AS daily_rate,
           (SELECT coalesce(round(max(porcentaje)), 0) FROM catalogo
            WHERE tabla = 'porc_descto_3ra_edad' AND porcentaje > 0
              AND 2025 - year(fecha_nacimiento) BETWEEN desde AND hasta) AS discount
    FROM (SELECT DISTINCT * FROM atencion) a
    JOIN persona p ON numrun = pac_run
    JOIN specialties USING (esp_id)
    WHERE year(fecha_venc_pago) = 2025 AND overdue > 0
)
SELECT pac_run, dv_run AS pac_dv_run,
       concat(trim(pnombre, ' '), ' ', trim(snombre, ' '), ' ',
              trim(apaterno, ' '), ' ', trim(amaterno, ' '))[1:50] AS pac_nombre,
       ate_id, fecha_venc_pago, fecha_pago, overdue AS dias_morosidad,
       substr(name, 1, 30) AS especialidad_atencion,
       round(overdue * daily_rate * (100 - discount) * 0.01)::BIGINT AS monto_multa
FROM late

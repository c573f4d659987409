-- Advances that do not lie in exactly one levy band.
WITH advances AS (
    SELECT DISTINCT t.*, k.nombre AS type_name, coalesce(monto_total_transaccion, 0) AS amount
    FROM transaccion_tarjeta_cliente t
    JOIN catalogo k ON k.tabla = 'tipo_transaccion_tarjeta' AND k.codigo = cod_tptran_tarjeta
    WHERE upper(k.nombre) LIKE '%AVANCE%'
)
SELECT nro_tarjeta, nro_transaccion, monto_total_transaccion,
       CASE WHEN monto_total_transaccion IS NULL THEN 'null_amount'
            WHEN count(codigo) = 0 THEN 'no_band' ELSE 'several_bands' END AS problem,
       count(codigo) AS band_count, first(codigo ORDER BY desde, codigo) AS first_band
FROM advances
LEFT JOIN catalogo
    ON tabla = 'tramo_aporte_sbif' AND monto_total_transaccion BETWEEN desde AND hasta
GROUP BY 1, 2, 3
HAVING band_count <> 1

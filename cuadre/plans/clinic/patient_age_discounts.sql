-- Each person's age on 28 February 2026 and the best discount for it.
WITH aged AS (
    SELECT numrun,
           CASE WHEN fecha_nacimiento <= DATE '2026-02-28'
                THEN 2026 - year(fecha_nacimiento) - (month(fecha_nacimiento) > 2)::INT
           END::INT AS age
    FROM persona
)
SELECT numrun, age, count(codigo) AS matching_bands,
       coalesce(max(porcentaje), 0)::DECIMAL(7, 4) AS discount
FROM aged
LEFT JOIN catalogo ON tabla = 'porc_descto_3ra_edad' AND age BETWEEN desde AND hasta
GROUP BY numrun, age

-- Punctual, late and unpaid bills by specialty and due month, with subtotals.
WITH billed AS (
    SELECT DISTINCT ate_id, esp_id AS specialty, fecha_pago,
           (year(fecha_venc_pago) * 100 + month(fecha_venc_pago))::INT AS due,
           fecha_pago::DATE - fecha_venc_pago::DATE AS overdue
    FROM atencion
    JOIN catalogo ON tabla = 'especialidad' AND codigo = esp_id
    WHERE fecha_venc_pago IS NOT NULL
)
SELECT CASE WHEN specialty IS NULL AND due IS NULL THEN 'total' WHEN due IS NULL THEN 'specialty'
            WHEN specialty IS NULL THEN 'month' ELSE 'specialty_month' END AS row_level,
       coalesce(specialty, 0) AS esp_id, coalesce(due, 0) AS due_month, count(*) AS bills,
       count(*) FILTER (overdue > 0) AS late_bills,
       count(*) FILTER (fecha_pago IS NULL) AS unpaid_bills,
       coalesce(sum(overdue) FILTER (overdue > 0), 0)::BIGINT AS days_late,
       avg(overdue) FILTER (overdue > 0) AS mean_days_late
FROM billed
GROUP BY CUBE (specialty, due)
HAVING count(*) > 0

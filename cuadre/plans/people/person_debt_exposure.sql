-- What each person has unpaid that fell due before 1 July 2026.
WITH debts(kind, numrun, amount, due) AS (
    SELECT 'loan', numrun, valor_cuota, fecha_venc_cuota
    FROM cuota_credito_cliente
    JOIN credito_cliente USING (nro_solic_credito)
    JOIN cliente USING (nro_cliente)
    WHERE fecha_pago_cuota IS NULL
    UNION ALL
    SELECT 'clinic', pac_run, costo, fecha_venc_pago::DATE
    FROM (SELECT DISTINCT * FROM atencion)
    WHERE fecha_pago IS NULL
    UNION ALL
    SELECT 'fee', numrun_rpgc, monto_total_gc, fecha_pago_gc
    FROM gasto_comun
    ANTI JOIN pago_gasto_comun USING (anno_mes_pcgc, id_edif, nro_depto)
)
SELECT numrun, coalesce(sum(amount) FILTER (kind = 'loan'), 0)::BIGINT AS loan_debt,
       coalesce(sum(amount) FILTER (kind = 'clinic'), 0)::BIGINT AS clinic_debt,
       coalesce(sum(amount) FILTER (kind = 'fee'), 0)::BIGINT AS fee_debt,
       loan_debt + clinic_debt + fee_debt AS total_debt, count(*) AS open_debts,
       min(due) AS oldest_due
FROM debts
WHERE due < DATE '2026-07-01' AND numrun IS NOT NULL
GROUP BY numrun

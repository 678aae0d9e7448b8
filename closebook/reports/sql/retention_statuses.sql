SELECT * FROM {accrual_statuses}
UNION ALL
SELECT *
FROM statuses
WHERE lower(rtrim(status_label, ' ')) IN ('estadopago espera aprobacion', 'en proceso de pago')

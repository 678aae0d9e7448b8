SELECT *
FROM statuses
WHERE lower(rtrim(status_label, ' ')) IN (
    'estadopago aprobado', 'estadopago porasociar', 'estadopago asociado factura', 'estadopago pagado'
)

SELECT period AS created_period, count(created_date) AS row_count, count(DISTINCT project_code) AS project_count,
       coalesce(sum(converted_amount), 0) AS amount_total
FROM {window_periods}
LEFT JOIN (
    SELECT DISTINCT project_code, project_name, statement_no, vendor_name, approved_date, status_label,
           created_period AS period, withholds_vat, created_date, converted_amount, vendor_tax_id, with_vat,
           invoice_period, company_id, cost_center
    FROM {accrual_combinations}
) USING (period)
GROUP BY period

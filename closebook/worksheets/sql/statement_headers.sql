SELECT statement_no, approved_at::DATE AS approved_date, strftime(created_at, '%Y%m') AS created_period,
       created_at::DATE AS created_date, (amount * fx_rate)::DECIMAL(32, 10) AS converted_amount, with_vat
FROM statements

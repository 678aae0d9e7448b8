SELECT statement_id, amount, fx_rate, (amount * fx_rate)::DECIMAL(32, 10) AS converted_amount FROM statements

SELECT rtrim(company_id, ' ') AS company_id, posting_period,
       CASE WHEN regexp_full_match(posting_period || '/' || period, '([0-9]{4}(0[1-9]|1[0-2])/?){2}')
            THEN date_diff('month', strptime(period, '%Y%m'), strptime(posting_period, '%Y%m'))
       END::INTEGER AS shift_months,
       count(*) AS ledger_rows, coalesce(sum(booked_cost), 0) AS booked_total
FROM ledger
GROUP BY ALL

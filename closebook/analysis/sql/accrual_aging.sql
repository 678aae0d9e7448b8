SELECT company_id, vendor_tax_id, count(DISTINCT statement_id) AS statement_count,
       min(created_period) AS oldest_period,
       coalesce(sum(converted_amount) FILTER (created_period = '201912'), 0) AS age_0,
       coalesce(sum(converted_amount) FILTER (created_period = '201911'), 0) AS age_1,
       coalesce(sum(converted_amount) FILTER (created_period = '201910'), 0) AS age_2,
       coalesce(sum(converted_amount) FILTER (created_period < '201910'), 0) AS age_3_plus,
       coalesce(sum(converted_amount), 0) AS open_total
FROM (
    SELECT DISTINCT statement_id, company_id, vendor_tax_id, created_period, converted_amount
    FROM {eligible_allocations}
    WHERE created_period <= '201912' AND invoice_period > '201912'
)
GROUP BY ALL

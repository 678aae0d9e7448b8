WITH pairs AS (
    SELECT of_contract.status_name AS contract_status, of_statement.status_name AS statement_status,
           subcontract_id, statement_id, st.amount * st.fx_rate AS product,
           row_number() OVER (PARTITION BY contract_status, statement_status, statement_id, product) AS nth
    FROM statements st
    JOIN subcontracts sub USING (subcontract_id)
    JOIN statuses of_contract ON of_contract.status_id = sub.status_id
    JOIN statuses of_statement ON of_statement.status_id = st.status_id
)
SELECT contract_status, statement_status, count(DISTINCT subcontract_id) AS subcontract_count,
       count(DISTINCT statement_id) AS statement_count,
       coalesce(sum(product) FILTER (nth = 1), 0) AS converted_total
FROM pairs
GROUP BY ALL

SELECT DISTINCT statement_id, subcontract_id, st.fx_rate,
       first(sub.fx_rate ORDER BY if(st.fx_rate > 0, greatest(st.fx_rate / sub.fx_rate, sub.fx_rate / st.fx_rate), 0), sub.fx_rate)
           AS contract_rate,
       (amount * (st.fx_rate - contract_rate))::DECIMAL(38, 10) AS misstatement
FROM statements st
JOIN subcontracts sub USING (subcontract_id)
WHERE sub.fx_rate > 0
GROUP BY statement_id, subcontract_id, st.fx_rate, amount
HAVING st.fx_rate IS NULL OR bool_and(st.fx_rate > 2 * sub.fx_rate OR 2 * st.fx_rate < sub.fx_rate)

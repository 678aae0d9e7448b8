SELECT * EXCLUDE (ap_posting_period)
FROM {accruals_with_ap_period}
WHERE ap_posting_period = '202002'

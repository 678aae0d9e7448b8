SELECT DISTINCT * EXCLUDE (ap_posting_period, issued_date) FROM {accrual_postings}

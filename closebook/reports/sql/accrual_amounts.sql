SELECT DISTINCT company_id, project_code, cost_center AS cost_item, created_period, converted_amount
FROM {accrual_combinations}

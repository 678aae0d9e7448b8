SELECT * FROM statements WHERE created_at::DATE <= DATE '2020-01-31'

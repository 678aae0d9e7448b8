SELECT strftime(month_start, '%Y%m') AS period, month_start
FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2020-02-01', INTERVAL 1 MONTH) months(month_start)

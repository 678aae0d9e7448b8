SELECT * FROM statements WHERE strftime(created_at, '%Y%m') = '201912'

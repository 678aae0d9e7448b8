SELECT * FROM statements WHERE strftime(created_at, '%Y%m') BETWEEN '201801' AND '202002'

SELECT * FROM statements WHERE with_vat = 1

SELECT * FROM {open_retentions}

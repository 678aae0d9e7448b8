SELECT * FROM {posting_documents}

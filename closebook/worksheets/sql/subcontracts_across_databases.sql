SELECT * FROM {contract_context}

SELECT * FROM ap_documents

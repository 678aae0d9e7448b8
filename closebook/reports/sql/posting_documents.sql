SELECT *, rtrim(company_id || '-' || ref_no, ' ') AS folio
FROM ap_documents
WHERE rtrim(doc_type, ' ') = 'D'

SELECT company_id, ref_no, rtrim(company_id || '-' || ref_no, ' ') AS folio FROM ap_documents

SELECT DISTINCT origin_id, vendor_name, subcontract_id, contract_no, contract_seq,
       rtrim(vendor_tax_id, ' ') AS vendor_tax_id
FROM contract_origins
LEFT JOIN subcontracts USING (origin_id)

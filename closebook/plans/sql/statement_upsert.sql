SELECT *
FROM statements
QUALIFY row_number() OVER (
    PARTITION BY statement_id
    ORDER BY recorded_at DESC NULLS LAST, statement_no DESC NULLS LAST, subcontract_id DESC NULLS LAST,
             status_id DESC NULLS LAST, invoice_id DESC NULLS LAST, created_at DESC NULLS LAST,
             approved_at DESC NULLS LAST, amount DESC NULLS LAST, fx_rate DESC NULLS LAST,
             with_vat DESC NULLS LAST
) = 1

SELECT subcontract_id, vat_flag, if(rtrim(vat_flag, ' ') = '0', 'SI', 'NO') AS withholds_vat FROM subcontracts

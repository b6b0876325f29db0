SELECT journal_id, line_no, if(role = 'ACQUISTO', 'NO_DOCUMENT', 'OTHER_MONTH') AS issue, account, accrual_date,
       posting_date, net
FROM net_postings
WHERE role = 'ACQUISTO' AND (ref_id IS NULL OR ref_id NOT IN (SELECT purchase_doc_id FROM purchase_docs))
   OR role = 'ONERE_ACQUISTO' AND last_day(posting_date) <> last_day(accrual_date)

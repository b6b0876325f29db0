SELECT * REPLACE (coalesce(total, coalesce(freight, 0) + coalesce(extras, 0))::DECIMAL(18, 2) AS total)
FROM carrier_records
WHERE record_no > 0 AND year IS NOT NULL AND month IS NOT NULL

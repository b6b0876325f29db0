SELECT f.file_id, count(r.record_no) > 0 AS accepted, count(*) FILTER (r.record_no > 0) AS records,
       coalesce(list_sort(list_distinct(list(r.carrier) FILTER (r.record_no > 0))), []) AS carriers,
       coalesce(list_sort(list_distinct(list(r.destination) FILTER (r.record_no > 0))), []) AS destinations,
       list_sort(list_distinct(list(r.year))) AS years,
       list_sort(list_distinct(list(r.month))) AS months
FROM landed_files f LEFT JOIN carrier_records r USING (file_id)
WHERE f.kind = 'carrier'
GROUP BY f.file_id

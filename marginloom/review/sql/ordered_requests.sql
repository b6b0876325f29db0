-- The requests, numbered in the order in which they take effect.
SELECT *, row_number() OVER (ORDER BY requested_at, request_id) AS turn FROM review_requests_load

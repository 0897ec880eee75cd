-- New entry ids above the log's largest id, in request order.
WITH c AS (SELECT DISTINCT request_seq FROM entry_requests WHERE op = 'create')
SELECT request_seq, (SELECT max(entry_id) FROM consumption) + row_number() OVER (ORDER BY request_seq) AS new_entry_id FROM c

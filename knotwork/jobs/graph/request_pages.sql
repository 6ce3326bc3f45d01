-- The page of each request; an empty page is one row with item_no 0.
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY node_id) AS item_no FROM {{request_matches}}),
pages AS (
    SELECT request_id, kind, (SELECT count(*) FROM numbered m WHERE m.request_id = r.request_id) AS total,
           CASE WHEN page_limit IS NULL THEN 0 ELSE greatest(page_offset, 0) END::BIGINT AS skipped,
           CASE WHEN page_limit IS NOT NULL THEN skipped + greatest(page_limit, 0) END AS last_no
    FROM read_requests r)
SELECT p.request_id, p.kind, coalesce(item_no, 0) AS item_no, node_id, name, total,
       coalesce(last_no < total, false) AS has_more
FROM pages p
LEFT JOIN numbered m ON m.request_id = p.request_id AND item_no > skipped AND item_no <= coalesce(last_no, total)

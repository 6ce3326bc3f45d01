SELECT id AS node_id, name, row_number() OVER (ORDER BY id) AS item_no, (item_no - 1) // 100 * 100 AS page_offset,
       count(*) OVER () AS total, page_offset + 100 < total AS has_more
FROM graph_nodes

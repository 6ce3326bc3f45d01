SELECT request_id, item_no, node_id, total, has_more FROM {{request_pages}} WHERE kind = 'filter'

SELECT request_id, item_no, node_id, name, total, has_more FROM {{request_pages}} WHERE kind = 'search'

SELECT node_id, part_no::INT AS part_no, name, type, era, status, year, rating, verified,
       tags[100 * part_no - 99 : 100 * part_no] AS tags
FROM (SELECT *, unnest(range(1, greatest((len(tags) + 99) // 100, 1) + 1)) AS part_no FROM {{node_attributes_wide}})

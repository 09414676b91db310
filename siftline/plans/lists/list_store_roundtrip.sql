SELECT list_key, row_number() OVER (PARTITION BY list_key ORDER BY pos) - 1 AS item_no, payload
FROM list_entries

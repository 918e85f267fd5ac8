-- Every range ends up as the source has it. Rows without an id lie in no range.
SELECT * FROM src_orders
UNION ALL BY NAME
SELECT * FROM brz_orders WHERE id IS NULL

WITH cells AS (
    SELECT *, CASE WHEN cell IS NULL THEN NULL
                   WHEN column_name IN ('email', 'address_line1') THEN 100
                   WHEN column_name IN ('phone', 'postal_code', 'payment_status') THEN 20
                   ELSE 50 END AS max_length
    FROM ${feed_cells})
SELECT source_table, record_id, arrived AS received_on, column_name,
       if(cell IS NULL, 'missing_value', 'too_long') AS violation,
       max_length, length(cell)::INT AS actual_length
FROM cells
WHERE length(cell) > max_length OR (cell IS NULL AND suffix(column_name, '_id'))

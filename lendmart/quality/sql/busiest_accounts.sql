SELECT column_name AS key_column, cell AS key_value, count(*) AS row_estimate
FROM ${feed_cells}
WHERE source_table = 'loan_repayments' AND column_name IN ('loan_id', 'customer_id')
  AND cell IS NOT NULL
GROUP BY column_name, cell
QUALIFY count(*) >= 0.002 * sum(count(*)) OVER (PARTITION BY column_name)

SELECT source_table, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count, count(DISTINCT cell) AS distinct_count
FROM ${feed_cells}
GROUP BY ALL

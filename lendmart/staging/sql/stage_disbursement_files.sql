SELECT file_name, cells[1]::BIGINT AS disbursement_id, cells[2] AS loan_id,
       cells[3]::BIGINT AS customer_id, cells[4]::DATE AS disbursement_date,
       cells[5]::DECIMAL(18, 2) AS disbursed_amount, cells[6] AS disbursement_method,
       cells[7]::TIMESTAMP AS created_date
FROM ${checked_lines}
WHERE source_table = 'disbursement_file_lines' AND reason IS NULL

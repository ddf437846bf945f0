SELECT file_name, cells[1]::BIGINT AS repayment_id, cells[2] AS loan_id,
       cells[3]::BIGINT AS customer_id, cells[4]::DATE AS payment_date,
       cells[5]::DECIMAL(18, 2) AS payment_amount, cells[6]::DECIMAL(18, 2) AS principal_component,
       cells[7]::DECIMAL(18, 2) AS interest_component, cells[8]::DECIMAL(18, 2) AS late_fee,
       cells[9] AS payment_status, cells[10]::TIMESTAMP AS created_date
FROM ${checked_lines}
WHERE source_table = 'repayment_file_lines' AND reason IS NULL

-- Every CSV line but the valid headers, with its fields and its first fault, if any.
WITH lines AS (
    SELECT *, string_split(regexp_replace(line_text, '\r\z', ''), ',') AS fields
    FROM (
        SELECT 'disbursement_file_lines' AS source_table, *,
               ['disbursement_id', 'loan_id', 'customer_id', 'disbursement_date',
                'disbursed_amount', 'disbursement_method', 'created_date'] AS header
        FROM disbursement_file_lines
        UNION ALL
        SELECT 'repayment_file_lines', *,
               ['repayment_id', 'loan_id', 'customer_id', 'payment_date', 'payment_amount',
                'principal_component', 'interest_component', 'late_fee', 'payment_status',
                'created_date']
        FROM repayment_file_lines)),
checked AS (
    SELECT *,
           bool_or(line_no = 1 AND fields = header)
               OVER (PARTITION BY source_table, file_name) AS has_header,
           header[list_position(fields[1:3], '')] AS first_missing,
           list_filter(header, lambda name, i: fields[i] <> '' AND NOT CASE
               WHEN name IN ('loan_id', 'disbursement_method') THEN length(fields[i]) <= 50
               WHEN name = 'payment_status' THEN length(fields[i]) <= 20
               WHEN name LIKE '%id' THEN regexp_full_match(fields[i], '\d{1,18}')
               WHEN name = 'created_date' THEN
                   regexp_full_match(fields[i], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                   AND fields[i] IS NOT DISTINCT FROM try_cast(fields[i] AS TIMESTAMP)::VARCHAR
               WHEN name LIKE '%date' THEN
                   regexp_full_match(fields[i], '\d{4}-\d\d-\d\d')
                   AND fields[i] IS NOT DISTINCT FROM try_cast(fields[i] AS DATE)::VARCHAR
               ELSE regexp_full_match(fields[i], '-?\d{1,16}(\.\d\d?)?') END)[1] AS first_bad
    FROM lines)
SELECT source_table, file_name, line_no,
       CASE WHEN NOT has_header THEN 'bad_header'
            WHEN len(fields) <> len(header) THEN 'field_count'
            WHEN first_missing IS NOT NULL THEN 'missing_value'
            WHEN first_bad IS NOT NULL THEN 'bad_value' END AS reason,
       CASE reason WHEN 'missing_value' THEN first_missing
                   WHEN 'bad_value' THEN first_bad END AS column_name,
       line_text,
       [nullif(field, '') FOR field IN fields] AS cells
FROM checked
WHERE NOT (line_no = 1 AND fields = header)

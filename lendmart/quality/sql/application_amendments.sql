WITH ranked AS (
    SELECT loan_id, loan_origination_id, created_date,
           row_number() OVER (
               PARTITION BY loan_id
               ORDER BY created_date DESC, loan_origination_id DESC, customer_id DESC,
                        application_date DESC, approval_date DESC, loan_amount DESC,
                        interest_rate DESC, loan_term_months DESC, loan_type DESC, channel DESC,
                        status DESC) AS version_rank,
           COLUMNS(* EXCLUDE (loan_id, loan_origination_id, created_date, received_on))::VARCHAR
    FROM loan_originations
    WHERE loan_id IS NOT NULL)
SELECT loan_id, version_rank, loan_origination_id, created_date, column_name,
       lead(cell) OVER backwards AS old_value, cell AS new_value
FROM ranked
UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (* EXCLUDE (loan_id, loan_origination_id, created_date, version_rank)))
WINDOW backwards AS (PARTITION BY loan_id, column_name ORDER BY version_rank)
QUALIFY lead(version_rank) OVER backwards IS NOT NULL AND old_value IS DISTINCT FROM new_value

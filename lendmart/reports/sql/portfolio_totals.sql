SELECT *
FROM (SELECT count(*) AS loan_count,
             coalesce(sum(approved_amount), 0)::DECIMAL(28, 2) AS approved_amount,
             coalesce(sum(disbursed_amount), 0)::DECIMAL(28, 2) AS disbursed_amount,
             coalesce(sum(outstanding_principal), 0)::DECIMAL(28, 2) AS outstanding_principal
      FROM ${refresh_loan_status})
POSITIONAL JOIN (
    SELECT count(*) AS payment_count,
           coalesce(sum(payment_amount), 0)::DECIMAL(28, 2) AS repaid_amount,
           coalesce(sum(payment_amount) FILTER (l.loan_id IS NULL), 0)::DECIMAL(28, 2)
               AS unmatched_amount
    FROM ${payment_facts} AS p LEFT JOIN ${loan_facts} AS l ON l.loan_id = p.loan_id)

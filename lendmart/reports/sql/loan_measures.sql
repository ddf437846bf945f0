-- The loan measures of each `grouped_by` value in `grouped_loans`, which the enclosing
-- statement defines.
SELECT grouped_by, count(*) AS loan_count,
       coalesce(sum(approved_amount), 0)::DECIMAL(28, 2) AS approved_amount,
       coalesce(sum(disbursed_amount), 0)::DECIMAL(28, 2) AS disbursed_amount,
       coalesce(sum(total_paid_amount), 0)::DECIMAL(28, 2) AS total_paid_amount,
       coalesce(sum(outstanding_principal), 0)::DECIMAL(28, 2) AS outstanding_principal,
       sum(default_flag)::BIGINT AS default_count, default_count / loan_count AS default_rate
FROM grouped_loans
GROUP BY grouped_by

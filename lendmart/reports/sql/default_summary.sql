SELECT loan_scope, count(loan_id) AS loan_count,
       count(*) FILTER (default_flag = 1) AS default_count,
       default_count / nullif(loan_count, 0) AS default_rate,
       coalesce(sum(l.outstanding_principal), 0)::DECIMAL(28, 2) AS outstanding_principal,
       coalesce(sum(l.outstanding_principal) FILTER (default_flag = 1), 0)::DECIMAL(28, 2)
           AS defaulted_principal
FROM (VALUES ('all'), ('funded')) AS scopes(loan_scope)
LEFT JOIN ${refresh_loan_status} AS l ON loan_scope = 'all' OR disbursed_amount IS NOT NULL
GROUP BY loan_scope

SELECT date_trunc('quarter', matures_on)::DATE AS quarter_start, loan_type, count(*) AS loan_count,
       sum(owed)::DECIMAL(28, 2) AS outstanding_principal,
       sum(owed * default_flag)::DECIMAL(28, 2) AS defaulted_principal,
       sum(owed * interest_rate) / sum(owed) FILTER (interest_rate IS NOT NULL) AS weighted_rate
FROM (SELECT *, outstanding_principal::DECIMAL(28, 2) AS owed FROM ${dated_loans})
WHERE owed > 0
GROUP BY ALL

SELECT date_trunc('month', originated_on)::DATE AS month_start, count(*) AS loan_count,
       count(disbursed_amount) AS funded_count, sum(default_flag)::BIGINT AS default_count,
       default_count / loan_count AS default_rate,
       default_count / nullif(funded_count, 0) AS funded_default_rate
FROM ${dated_loans}
GROUP BY month_start

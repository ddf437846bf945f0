SELECT customer_id, count(*) AS loan_count, sum(lent)::DECIMAL(28, 2) AS disbursed_amount,
       sum(outstanding_principal) / sum(lent) AS open_share, avg(default_flag) AS default_share
FROM (SELECT *, disbursed_amount AS lent FROM ${refresh_loan_status})
WHERE customer_id IS NOT NULL AND lent > 0
GROUP BY customer_id

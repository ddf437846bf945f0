SELECT date_trunc('month', payment_date)::DATE AS month_start, count(*) AS payment_count,
       coalesce(sum(payment_amount), 0)::DECIMAL(28, 2) AS repaid_amount,
       coalesce(sum(principal_component), 0)::DECIMAL(28, 2) AS principal_amount,
       coalesce(sum(interest_component), 0)::DECIMAL(28, 2) AS interest_amount,
       coalesce(sum(late_fee), 0)::DECIMAL(28, 2) AS late_fee_amount
FROM ${winning_repayments}
GROUP BY month_start

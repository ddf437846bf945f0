WITH flows AS (
    SELECT date_trunc('month', disbursed_on) AS month, disbursed_amount AS lent FROM ${dated_loans}
    UNION ALL BY NAME
    SELECT date_trunc('month', payment_date) AS month, payment_amount FROM ${winning_repayments}),
months AS (
    SELECT month::DATE AS month_start, coalesce(sum(lent), 0)::DECIMAL(28, 2) AS disbursed_amount,
           coalesce(sum(payment_amount), 0)::DECIMAL(28, 2) AS repaid_amount
    FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
          FROM flows)
    LEFT JOIN flows USING (month)
    GROUP BY month)
SELECT *, (repaid_amount - disbursed_amount)::DECIMAL(28, 2) AS net_amount,
       sum(net_amount) OVER (ORDER BY month_start)::DECIMAL(28, 2) AS cumulative_net,
       sum(repaid_amount) OVER (PARTITION BY year(month_start) ORDER BY month_start)::DECIMAL(28, 2)
           AS repaid_year_to_date,
       lag(repaid_amount, 12) OVER (ORDER BY month_start) AS repaid_year_before
FROM months

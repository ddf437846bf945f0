WITH last_money AS (
    SELECT loan_id, max(payment_date) AS last_paid
    FROM ${winning_repayments}
    WHERE payment_amount > 0 AND payment_date <= DATE '2025-12-31'
    GROUP BY loan_id),
aged AS (
    SELECT *, DATE '2025-12-31' - coalesce(last_paid, originated_on) AS days
    FROM ${dated_loans} LEFT JOIN last_money USING (loan_id)
    WHERE outstanding_principal > 0 AND originated_on <= DATE '2025-12-31')
SELECT loan_type, status,
       CASE WHEN days > 90 THEN '91+' WHEN days > 60 THEN '61-90' WHEN days > 30 THEN '31-60'
            ELSE '0-30' END AS age_bucket,
       count(*) AS loan_count, sum(outstanding_principal)::DECIMAL(28, 2) AS outstanding_principal
FROM aged
GROUP BY ALL

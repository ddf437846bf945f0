WITH paid AS (
    SELECT DISTINCT date_trunc('month', payment_date)::DATE AS month, customer_id
    FROM ${ranked_repayments}
    WHERE payment_amount > 0)
SELECT month_start, count(DISTINCT customer_id) FILTER (month = month_start) AS month_payers,
       count(DISTINCT customer_id) AS trailing_payers
FROM (SELECT DISTINCT month AS month_start FROM paid)
JOIN paid ON date_diff('month', month, month_start) BETWEEN 0 AND 11
GROUP BY month_start

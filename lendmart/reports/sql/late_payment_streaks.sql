WITH days AS (
    SELECT *, day_late + day_missed > 0 AS is_bad,
           row_number() OVER (PARTITION BY loan_id ORDER BY payment_date DESC) AS from_end
    FROM ${daily_payments}),
bad_days AS (
    SELECT *, from_end + row_number() OVER (PARTITION BY loan_id ORDER BY payment_date) AS streak
    FROM days WHERE is_bad)
SELECT loan_id, min(payment_date) AS first_date, max(payment_date) AS last_date,
       count(*) AS bad_days, sum(day_missed)::BIGINT AS missed_count, min(from_end) = 1 AS ongoing
FROM bad_days
GROUP BY loan_id, streak
HAVING count(*) >= 2

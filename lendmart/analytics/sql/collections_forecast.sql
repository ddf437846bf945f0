WITH collected AS (
    SELECT loan_type, date_diff('month', DATE '2019-12-01', payment_date) AS month_no,
           payment_amount
    FROM ${winning_repayments} JOIN ${loan_facts} USING (loan_id)
    WHERE month_no <= 72),
months AS (
    SELECT loan_type, month_no, coalesce(sum(payment_amount), 0) AS amount
    FROM (FROM collected
          UNION ALL
          SELECT loan_type, unnest(range(1, 73)), NULL
          FROM (SELECT DISTINCT loan_type FROM collected))
    GROUP BY ALL),
lines AS (
    SELECT loan_type, regr_intercept(amount, month_no) AS intercept,
           regr_slope(amount, month_no) AS slope, unnest(range(73, 79))::INT AS ahead
    FROM months
    GROUP BY loan_type)
SELECT loan_type, (DATE '2019-12-01' + to_months(ahead))::DATE AS month_start,
       intercept + slope * ahead AS forecast_amount, slope AS monthly_change
FROM lines

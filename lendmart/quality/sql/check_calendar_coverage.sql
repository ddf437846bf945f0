WITH needed AS (
    SELECT unnest([application_date, approval_date]) AS day, 1 AS uses FROM loan_originations
    UNION ALL SELECT disbursement_date, 1 FROM loan_disbursements
    UNION ALL SELECT payment_date, 1 FROM loan_repayments
    UNION ALL
    SELECT unnest(generate_series(DATE '2020-01-01', DATE '2035-12-31', INTERVAL 1 DAY))::DATE, 0),
missing AS (
    SELECT *, day - dense_rank() OVER (ORDER BY day)::INT AS run
    FROM needed ANTI JOIN ${calendar_days} USING (day)
    WHERE day IS NOT NULL)
SELECT min(day) AS gap_start, max(day) AS gap_end, count(DISTINCT day) AS day_count,
       sum(uses)::BIGINT AS value_count
FROM missing
GROUP BY run

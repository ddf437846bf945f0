WITH facts AS (
    SELECT unnest(['origination', 'disbursement', 'maturity']) AS date_role,
           unnest([origination_date_key, disbursement_date_key, maturity_date_key]) AS date_key,
           unnest([approved_amount, disbursed_amount, disbursed_amount]) AS money
    FROM ${loan_facts}
    UNION ALL
    SELECT 'payment', payment_date_key, payment_amount FROM ${payment_facts})
SELECT date_role, ['total', 'year', 'quarter', 'month', 'day'][depth + 1] AS period_level,
       if(depth >= 1, year(day), NULL)::INT AS calendar_year,
       if(depth >= 2, quarter(day), NULL)::INT AS calendar_quarter,
       if(depth >= 3, month(day), NULL)::INT AS calendar_month,
       if(depth >= 4, day(day), NULL)::INT AS day_of_month,
       count(*) AS fact_count, coalesce(sum(money), 0)::DECIMAL(28, 2) AS amount
FROM (SELECT *, unnest(range(5)) AS depth FROM facts JOIN ${calendar_days} USING (date_key))
GROUP BY ALL

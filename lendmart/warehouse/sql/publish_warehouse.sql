SELECT 'dim_date' AS table_name, date_key // 10000 AS data_year, count(*) AS row_count,
       NULL::DECIMAL(28, 2) AS total_amount
FROM ${calendar_days} GROUP BY 2
UNION ALL
SELECT 'dim_customer', NULL, count(*), NULL FROM ${newest_customers} HAVING count(*) > 0
UNION ALL
SELECT 'fact_loan', origination_date_key // 10000, count(*),
       coalesce(sum(approved_amount), 0)::DECIMAL(28, 2)
FROM ${loan_facts} GROUP BY 2
UNION ALL
SELECT 'fact_repayment', payment_date_key // 10000, count(*),
       coalesce(sum(payment_amount), 0)::DECIMAL(28, 2)
FROM ${payment_facts} GROUP BY 2

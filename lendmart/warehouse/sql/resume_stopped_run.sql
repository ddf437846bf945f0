SELECT 'dim_date' AS table_name, count(*) AS row_count, count(*) AS key_count,
       NULL::DECIMAL(28, 2) AS paid_amount, NULL::BIGINT AS default_count
FROM ${calendar_days}
UNION ALL
SELECT 'dim_customer', count(*), count(*), NULL, NULL FROM ${newest_customers}
UNION ALL
SELECT 'fact_loan', count(*), count(*), coalesce(sum(total_paid_amount), 0)::DECIMAL(28, 2),
       count(*) FILTER (default_flag = 1)
FROM ${loans_after_two_snapshots}
UNION ALL
SELECT 'fact_repayment', count(*), count(*), coalesce(sum(payment_amount), 0)::DECIMAL(28, 2), NULL
FROM ${payments_after_two_snapshots}

SELECT date_trunc('month', day)::DATE AS month_start, count(*) AS loan_count,
       coalesce(sum(loan_amount), 0)::DECIMAL(28, 2) AS approved_amount
FROM ${latest_originations} JOIN ${calendar_days} ON day = coalesce(approval_date, application_date)
GROUP BY month_start

WITH states AS (
    SELECT *, outstanding_principal AS owed,
           lag(default_flag, 1, 0) OVER (PARTITION BY loan_id ORDER BY month_end) AS flag_before
    FROM ${month_end_loan_snapshot})
SELECT month_end, count(*) FILTER (status <> 'Closed') AS open_count,
       count(*) FILTER (status = 'Delinquent') AS default_count,
       count(*) FILTER (default_flag > flag_before) AS new_default_count,
       sum(owed)::DECIMAL(28, 2) AS outstanding_principal,
       sum(if(status = 'Delinquent', owed, 0))::DECIMAL(28, 2) AS defaulted_principal,
       default_count / nullif(open_count, 0) AS default_rate
FROM states
GROUP BY month_end

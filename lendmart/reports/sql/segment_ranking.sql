WITH grouped_loans AS (SELECT *, [loan_type, channel] AS grouped_by FROM ${refresh_loan_status})
SELECT grouped_by[1] AS loan_type, grouped_by[2] AS channel, loan_count, default_count,
       disbursed_amount, total_paid_amount, default_rate,
       (total_paid_amount * 100)::HUGEINT / nullif((disbursed_amount * 100)::HUGEINT, 0)
           AS paid_ratio,
       rank() OVER (ORDER BY default_rate, paid_ratio DESC)::INT AS segment_rank
FROM ${loan_measures}

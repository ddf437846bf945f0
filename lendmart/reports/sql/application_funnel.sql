SELECT date_trunc('month', application_date)::DATE AS month_start, channel,
       count(*) AS application_count,
       count(*) FILTER (status = 'Approved') AS approved_count,
       count(*) FILTER (status = 'Rejected') AS rejected_count,
       count(disbursed_amount) AS funded_count,
       median(approval_date - application_date)
           FILTER (status = 'Approved' AND approval_date >= application_date)
           AS median_days_to_approval,
       median(disbursement_date - application_date)
           FILTER (disbursed_amount IS NOT NULL AND disbursement_date >= application_date)
           AS median_days_to_funding
FROM ${latest_originations} LEFT JOIN ${latest_disbursements} USING (loan_id)
WHERE application_date IS NOT NULL
GROUP BY ALL

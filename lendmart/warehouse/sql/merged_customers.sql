WITH stored AS (
    WITH customer_records AS (FROM main.customer_records WHERE received_on < DATE '2025-07-01')
    SELECT * FROM ${newest_customers}),
incoming AS (
    WITH customer_records AS (FROM main.customer_records WHERE received_on >= DATE '2025-07-01')
    SELECT * FROM ${newest_customers})
SELECT *, if(customer_id IN (SELECT customer_id FROM stored), 'updated', 'inserted') AS merge_action
FROM incoming
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN incoming USING (customer_id)

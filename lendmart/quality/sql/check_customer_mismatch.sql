WITH movements AS (
    SELECT loan_id, 'disbursement' AS movement, customer_id, disbursed_amount AS moved
    FROM ${latest_disbursements}
    UNION ALL
    SELECT loan_id, 'repayment', customer_id, payment_amount FROM ${payment_facts})
SELECT loan_id, movement, m.customer_id AS other_customer_id, l.customer_id AS borrower_id,
       count(*) AS movement_count, coalesce(sum(moved), 0)::DECIMAL(28, 2) AS amount
FROM movements AS m JOIN ${loan_facts} AS l USING (loan_id)
WHERE m.customer_id <> l.customer_id
GROUP BY ALL

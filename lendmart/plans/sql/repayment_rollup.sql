SELECT loan_id, count(*) AS payment_count,
       sum(payment_amount)::DECIMAL(28, 2) AS total_paid_amount,
       sum(principal_component)::DECIMAL(28, 2) AS total_principal,
       sum(interest_component)::DECIMAL(28, 2) AS total_interest,
       sum(late_fee)::DECIMAL(28, 2) AS total_late_fee,
       count(*) FILTER (payment_status = 'Late') AS late_count,
       count(*) FILTER (payment_status = 'Missed') AS missed_count
FROM ${payment_facts}
GROUP BY loan_id

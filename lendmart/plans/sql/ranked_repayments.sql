-- The loadable payment records; the one with recency 1 wins.
SELECT r.* EXCLUDE (received_on), date_key AS payment_date_key,
       row_number() OVER (
           PARTITION BY loan_id, customer_id, payment_date, payment_amount
           ORDER BY created_date DESC, repayment_id DESC, principal_component DESC,
                    interest_component DESC, late_fee DESC, payment_status DESC) AS recency
FROM loan_repayments AS r
JOIN ${calendar_days} ON day = payment_date
WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL

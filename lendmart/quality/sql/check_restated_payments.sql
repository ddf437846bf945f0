SELECT repayment_id, loan_id, count(*) OVER record AS payment_count,
       coalesce(sum(payment_amount) OVER record, 0)::DECIMAL(28, 2) AS loaded_amount,
       payment_amount AS latest_amount,
       (loaded_amount - coalesce(payment_amount, 0))::DECIMAL(28, 2) AS overstated_amount
FROM ${winning_repayments}
WHERE repayment_id IS NOT NULL
WINDOW record AS (PARTITION BY repayment_id)
QUALIFY payment_count > 1 AND 1 = row_number() OVER (
    record ORDER BY created_date DESC, loan_id DESC, customer_id DESC, payment_date DESC,
                    payment_amount DESC)

WITH loan_totals AS (
    SELECT loan_id, payment_date, day_paid, disbursed_amount,
           sum(day_paid) OVER so_far AS paid, sum(day_principal) OVER so_far AS principal,
           sum(day_late) OVER so_far AS late, sum(day_missed) OVER so_far AS missed
    FROM ${daily_payments} JOIN ${loan_facts} USING (loan_id)
    WHERE disbursed_amount IS NOT NULL
    WINDOW so_far AS (PARTITION BY loan_id ORDER BY payment_date))
SELECT loan_id, payment_date, day_paid::DECIMAL(18, 2) AS paid_amount,
       ruled_paid AS total_paid_amount, ruled_balance AS outstanding_principal,
       ruled_status AS status, ruled_flag AS default_flag
FROM ${status_rule}

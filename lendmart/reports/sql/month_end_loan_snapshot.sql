WITH grid AS (
    SELECT loan_id, customer_id, loan_type, disbursed_amount, months_on_book::INT AS months_on_book,
           last_day(disbursed_on + to_months(months_on_book::INT)) AS month_end
    FROM (SELECT *, unnest(range(date_diff('month', disbursed_on, DATE '2025-12-31') + 1))
                        AS months_on_book
          FROM ${dated_loans}
          WHERE disbursed_amount IS NOT NULL)),
loan_totals AS (
    SELECT g.*, sum(day_paid) AS paid, sum(day_principal) AS principal, sum(day_late) AS late,
           sum(day_missed) AS missed
    FROM grid AS g
    LEFT JOIN ${daily_payments} AS p ON p.loan_id = g.loan_id AND p.payment_date <= g.month_end
    GROUP BY ALL)
SELECT loan_id, month_end, customer_id, loan_type, months_on_book,
       ruled_paid AS total_paid_amount, ruled_balance AS outstanding_principal,
       ruled_status AS status, ruled_flag AS default_flag
FROM ${status_rule}

-- The loads are repeated for the close of every month, and for one that sees all rows.
WITH closes AS (
    SELECT DISTINCT last_day(day) AS closed FROM ${calendar_days}
    UNION ALL SELECT DATE '9999-12-31'),
applied AS (
    SELECT closed, loan_id, coalesce(approval_date, application_date) AS day, loan_amount
    FROM loan_originations JOIN closes ON received_on <= closed
    WHERE loan_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY closed, loan_id
        ORDER BY created_date DESC, loan_origination_id DESC, customer_id DESC,
                 application_date DESC, approval_date DESC, loan_amount DESC)),
released AS (
    SELECT closed, loan_id, disbursement_date, disbursed_amount
    FROM loan_disbursements JOIN closes ON received_on <= closed
    QUALIFY 1 = row_number() OVER (
        PARTITION BY closed, loan_id
        ORDER BY created_date DESC, disbursement_id DESC, customer_id DESC, disbursement_date DESC,
                 disbursed_amount DESC)),
loans AS (FROM applied SEMI JOIN ${calendar_days} USING (day)),
payments AS (
    SELECT DISTINCT closed, loan_id, customer_id, payment_date, payment_amount
    FROM loan_repayments JOIN closes ON received_on <= closed
    WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL),
facts AS (
    SELECT *, closed = last_day(day) AS was_reported, year(closed) = 9999 AS is_current
    FROM (
        SELECT 'approved' AS measure, closed, day, loan_amount AS amount FROM loans
        UNION ALL
        SELECT 'disbursed', closed, disbursement_date, disbursed_amount
        FROM loans JOIN released USING (closed, loan_id)
        UNION ALL
        SELECT 'repaid', closed, payment_date, payment_amount FROM payments)
    SEMI JOIN ${calendar_days} USING (day))
SELECT measure, date_trunc('month', day)::DATE AS month_start,
       count(*) FILTER (was_reported) AS reported_count,
       coalesce(sum(amount) FILTER (was_reported), 0)::DECIMAL(28, 2) AS reported_amount,
       count(*) FILTER (is_current) AS current_count,
       coalesce(sum(amount) FILTER (is_current), 0)::DECIMAL(28, 2) AS current_amount,
       (current_amount - reported_amount)::DECIMAL(28, 2) AS restated_amount
FROM facts
WHERE was_reported OR is_current
GROUP BY 1, 2

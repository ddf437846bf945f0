WITH releases AS (
    SELECT DISTINCT loan_id, disbursement_date AS day, disbursed_amount AS amount
    FROM loan_disbursements
    WHERE day IS NOT NULL AND amount IS NOT NULL)
SELECT loan_id, count(*) AS release_count, sum(amount)::DECIMAL(28, 2) AS released_amount,
       min(day) AS first_release, max(day) AS last_release, approved_amount, disbursed_amount,
       (sum(amount) - coalesce(disbursed_amount, 0))::DECIMAL(28, 2) AS uncounted_amount
FROM releases JOIN ${loan_facts} USING (loan_id)
GROUP BY loan_id, approved_amount, disbursed_amount
HAVING release_count > 1

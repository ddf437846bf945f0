-- The status rule over `loan_totals`, which the enclosing statement defines with the columns
-- disbursed_amount, paid, principal, late and missed.
SELECT *,
       coalesce(paid, 0)::DECIMAL(18, 2) AS ruled_paid,
       greatest(disbursed_amount - coalesce(principal, 0), 0)::DECIMAL(18, 2) AS ruled_balance,
       CASE WHEN ruled_balance = 0 AND principal > 0 THEN 'Closed'
            WHEN ruled_balance > 0 AND (missed > 0 OR late > 1) THEN 'Delinquent'
            ELSE 'Active' END AS ruled_status,
       (ruled_status = 'Delinquent')::INT AS ruled_flag
FROM loan_totals

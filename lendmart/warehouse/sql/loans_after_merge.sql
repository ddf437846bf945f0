-- The earlier loans merged with `incoming_loans`, which the enclosing statement defines.
WITH stored AS ${earlier_loans}
SELECT i.* REPLACE (s.total_paid_amount AS total_paid_amount,
                    s.outstanding_principal AS outstanding_principal,
                    s.default_flag AS default_flag),
       'updated' AS merge_action
FROM incoming_loans AS i JOIN stored AS s USING (loan_id)
UNION ALL
SELECT *, 'inserted' FROM incoming_loans ANTI JOIN stored USING (loan_id)
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN incoming_loans USING (loan_id)

WITH incoming_loans AS ${loan_facts},
reloaded AS ${loans_after_merge},
stored_loans AS (FROM reloaded),
stored_payments AS ${payments_after_two_snapshots}
SELECT * FROM ${refreshed_loans}

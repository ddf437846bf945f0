WITH states AS ${month_end_loan_snapshot}
SELECT a.loan_type, a.status AS from_status, b.status AS to_status, count(*) AS move_count,
       sum(a.outstanding_principal)::DECIMAL(28, 2) AS moved_principal,
       count(*) / sum(count(*)) OVER (PARTITION BY a.loan_type, a.status) AS roll_rate
FROM states AS a
JOIN states AS b ON b.loan_id = a.loan_id AND b.months_on_book = a.months_on_book + 1
GROUP BY a.loan_type, a.status, b.status

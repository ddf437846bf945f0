WITH RECURSIVE rates AS MATERIALIZED ${status_roll_rates},
projected AS (
    SELECT loan_type, 0 AS months_ahead, status, count(*)::DOUBLE AS loans
    FROM ${month_end_loan_snapshot}
    WHERE month_end = DATE '2025-12-31'
    GROUP BY loan_type, status
    UNION ALL
    SELECT p.loan_type, months_ahead + 1, coalesce(to_status, status),
           sum(loans * coalesce(roll_rate, 1))
    FROM projected AS p
    LEFT JOIN rates AS r ON r.loan_type IS NOT DISTINCT FROM p.loan_type AND from_status = status
    WHERE months_ahead < 24
    GROUP BY ALL)
SELECT loan_type, months_ahead, listed AS status,
       sum(if(p.status = listed, loans, 0)) AS expected_loans
FROM (SELECT *, unnest(['Active', 'Delinquent', 'Closed']) AS listed FROM projected) AS p
WHERE months_ahead > 0
GROUP BY loan_type, months_ahead, listed

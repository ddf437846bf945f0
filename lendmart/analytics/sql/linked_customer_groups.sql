WITH RECURSIVE customers AS MATERIALIZED ${newest_customers},
contacts AS MATERIALIZED (
    SELECT customer_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS contact
    FROM customers WHERE contains(email, '@')
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '\D', '', 'g') AS digits
    FROM customers WHERE length(digits) >= 7),
reached AS (
    SELECT customer_id, customer_id AS other FROM customers
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached AS r
    JOIN contacts AS a ON a.customer_id = r.other
    JOIN contacts AS b ON b.contact = a.contact)
SELECT r.customer_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
       coalesce(sum(outstanding_principal), 0)::DECIMAL(28, 2) AS group_exposure
FROM reached AS r LEFT JOIN ${refresh_loan_status} AS l ON l.customer_id = r.other
GROUP BY r.customer_id

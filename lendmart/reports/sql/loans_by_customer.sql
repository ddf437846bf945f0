WITH grouped_loans AS (SELECT *, customer_id AS grouped_by FROM ${refresh_loan_status})
SELECT customer_id, first_name, last_name, city, state, country, m.* EXCLUDE (grouped_by)
FROM ${loan_measures} AS m JOIN ${newest_customers} ON customer_id = grouped_by

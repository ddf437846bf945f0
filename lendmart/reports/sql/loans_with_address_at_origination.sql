SELECT loan_id, l.customer_id, origination_date_key, past.created_date AS version_date,
       past.city AS city_then, past.state AS state_then, now.city AS city_now,
       now.state AS state_now
FROM ${loan_facts} AS l
LEFT JOIN ${dated_customer_records} AS past
    ON past.customer_id = l.customer_id
   AND past.created_date::DATE <= strptime(origination_date_key::VARCHAR, '%Y%m%d')::DATE
LEFT JOIN ${newest_customers} AS now ON now.customer_id = l.customer_id
QUALIFY 1 = row_number() OVER (PARTITION BY loan_id ORDER BY past.created_date DESC)

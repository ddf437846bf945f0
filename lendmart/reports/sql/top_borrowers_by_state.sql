SELECT country, state,
       row_number() OVER (region ORDER BY exposure DESC, customer_id)::INT AS state_rank,
       customer_id, open_loans, exposure,
       (exposure * 100)::HUGEINT / sum((exposure * 100)::HUGEINT) OVER region AS state_share
FROM ${exposures} JOIN ${newest_customers} USING (customer_id)
WINDOW region AS (PARTITION BY country, state)
QUALIFY state_rank <= 10

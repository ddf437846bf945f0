WITH dated AS (
    SELECT loan_id, coalesce(approval_date, application_date) AS originated, disbursement_date,
           try(originated + to_months(loan_term_months))::DATE AS matures
    FROM ${latest_originations} LEFT JOIN ${latest_disbursements} USING (loan_id)),
keyed AS (
    SELECT loan_id,
           [if(year(day) BETWEEN 2019 AND 2060, strftime(day, '%Y%m%d'), NULL)::INT
            FOR day IN [originated, disbursement_date, matures]] AS date_keys
    FROM dated),
changed AS (
    SELECT loan_id, date_keys[1] AS origination_date_key, date_keys[2] AS disbursement_date_key,
           date_keys[3] AS maturity_date_key
    FROM keyed WHERE date_keys[1] IS NOT NULL
    EXCEPT
    SELECT loan_id, origination_date_key, disbursement_date_key, maturity_date_key
    FROM ${loan_facts})
SELECT loan_id,
       if(loan_id IN (SELECT loan_id FROM ${loan_facts}), 'keys_filled', 'inserted') AS change_kind,
       * EXCLUDE (loan_id)
FROM changed

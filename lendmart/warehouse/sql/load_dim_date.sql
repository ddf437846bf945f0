WITH asked AS (
    SELECT day, 1 AS load_no FROM ${calendar_days}
    UNION ALL
    SELECT unnest(generate_series(min(application_date), max(application_date), INTERVAL 1 DAY)), 2
    FROM loan_originations)
SELECT strftime(day, '%Y%m%d')::INT AS date_key, day::DATE AS calendar_date,
       year(day)::SMALLINT AS calendar_year, quarter(day)::TINYINT AS calendar_quarter,
       month(day)::TINYINT AS calendar_month, monthname(day) AS month_name,
       day(day)::TINYINT AS day_of_month, dayname(day) AS day_of_week_name,
       min(load_no) AS added_by_load
FROM asked
GROUP BY day

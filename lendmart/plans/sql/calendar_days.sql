-- The default calendar.
SELECT day::DATE AS day, strftime(day, '%Y%m%d')::INT AS date_key
FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days(day)

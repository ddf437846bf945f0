SELECT job_name, date_trunc('month', run_started)::DATE AS month_start, count(*) AS run_count,
       count(*) FILTER (run_status = 'Completed') AS completed_count,
       count(*) FILTER (run_status = 'Failed') AS failed_count,
       count(*) FILTER (run_status = 'Started') AS unfinished_count,
       count(DISTINCT run_started::DATE) FILTER (run_status = 'Completed') AS days_completed,
       median((epoch_us(run_ended) - epoch_us(run_started)) / 1e6)
           FILTER (run_status = 'Completed' AND run_ended >= run_started) AS median_seconds
FROM ${run_history}
WHERE run_started IS NOT NULL
GROUP BY ALL

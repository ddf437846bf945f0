WITH endings AS (
    FROM run_log_events
    WHERE run_status <> 'Started'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY log_id ORDER BY event_time DESC, run_status DESC, notes DESC)),
runs AS (
    SELECT log_id, max(job_name) AS job_name, max(notes) AS notes,
           min(event_time) FILTER (run_status = 'Started') AS run_started
    FROM run_log_events
    GROUP BY log_id)
SELECT log_id, r.job_name, coalesce(e.run_status, 'Started') AS run_status, r.run_started,
       e.event_time AS run_ended, if(e.run_status IS NULL, r.notes, e.notes) AS notes,
       row_number() OVER (ORDER BY log_id DESC) AS recency
FROM runs AS r LEFT JOIN endings AS e USING (log_id)

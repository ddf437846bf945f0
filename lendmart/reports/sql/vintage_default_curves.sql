WITH states AS (
    SELECT months_on_book, date_trunc('quarter', min(month_end) OVER so_far)::DATE AS cohort_start,
           max(default_flag) OVER so_far AS ever
    FROM ${month_end_loan_snapshot}
    WINDOW so_far AS (PARTITION BY loan_id ORDER BY month_end))
SELECT cohort_start, months_on_book, count(*) AS loan_count,
       sum(ever)::BIGINT AS ever_default_count, ever_default_count / loan_count AS ever_default_rate
FROM states
GROUP BY cohort_start, months_on_book

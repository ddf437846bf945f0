SELECT customer_id, exposure, row_number() OVER largest_first AS exposure_rank,
       sum(exposure) OVER largest_first::DECIMAL(28, 2) AS cumulative_exposure,
       (cumulative_exposure * 100)::HUGEINT / sum((exposure * 100)::HUGEINT) OVER ()
           AS cumulative_share,
       ceil(10 * exposure_rank / count(*) OVER ())::INT AS decile
FROM ${exposures}
WINDOW largest_first AS (ORDER BY exposure DESC, customer_id)

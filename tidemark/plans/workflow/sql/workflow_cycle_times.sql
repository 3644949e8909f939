-- uses: workflow_stays
WITH mappings AS (
    SELECT date_trunc('month', min(entered_at))::DATE AS cohort_month,
           (epoch_us(min(entered_at) FILTER (status = 'Published')) - epoch_us(min(entered_at)))
               // 1000000 AS took,
           min(stay_no) FILTER (status = 'Rework') < min(stay_no) FILTER (status = 'Published')
               AS reworked
    FROM workflow_stays
    GROUP BY map_id
)
SELECT cohort_month, count(*) AS mapping_count, count(took) AS published_count,
       count(*) FILTER (reworked) AS reworked_count, avg(took) AS mean_seconds,
       list(took ORDER BY took)[(9 * count(took) + 9) // 10] AS p90_seconds
FROM mappings
GROUP BY cohort_month

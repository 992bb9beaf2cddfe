SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS fetches,
       count(*) FILTER (failed) AS failures, 100 * failures / count(*) AS failure_pct
FROM (
    SELECT html IS NULL AS failed,
           time_bucket(INTERVAL 6 HOUR, fetched_at)
               - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM (SELECT DISTINCT * FROM result_pages)
)
GROUP BY window_start

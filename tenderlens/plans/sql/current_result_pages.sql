SELECT url, count(*) AS fetches, count(*) - count(html) AS failed_fetches,
       count(DISTINCT html) AS html_versions,
       last(f.fetch_id ORDER BY f.fetched_at, f.fetch_id) FILTER (html IS NOT NULL) AS fetch_id,
       max(f.fetched_at) FILTER (html IS NOT NULL) AS fetched_at,
       sha256(last(html ORDER BY f.fetched_at, f.fetch_id) FILTER (html IS NOT NULL)) AS html_sha256
FROM (SELECT DISTINCT * FROM result_pages) f
GROUP BY url

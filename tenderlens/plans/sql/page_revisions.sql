-- uses: evaluate_result_pages
WITH vendors AS (
    SELECT fetch_id, upper(e.vendor_name) AS vendor_name, vendor_rank, vendor_price
    FROM evaluate_result_pages e
    QUALIFY row_idx = min(row_idx) OVER (PARTITION BY fetch_id, upper(e.vendor_name))
), steps AS (
    SELECT fetch_id, url,
           lag(fetch_id) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS previous_fetch_id
    FROM (SELECT DISTINCT fetch_id, url, fetched_at FROM result_pages)
    SEMI JOIN vendors USING (fetch_id)
    QUALIFY previous_fetch_id IS NOT NULL
), earlier AS (
    SELECT s.*, vendor_name, vendor_rank AS old_rank, vendor_price AS old_price, true AS was_there
    FROM steps s JOIN vendors v ON v.fetch_id = s.previous_fetch_id
), later AS (
    SELECT s.*, vendor_name, vendor_rank AS new_rank, vendor_price AS new_price, true AS is_there
    FROM steps s JOIN vendors v ON v.fetch_id = s.fetch_id
)
SELECT fetch_id, vendor_name, url, previous_fetch_id,
       CASE WHEN was_there IS NULL THEN 'added'
            WHEN is_there IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       old_rank, new_rank, old_price, new_price
FROM earlier FULL JOIN later USING (fetch_id, vendor_name, url, previous_fetch_id)
WHERE change_kind <> 'changed'
   OR old_rank IS DISTINCT FROM new_rank OR old_price IS DISTINCT FROM new_price

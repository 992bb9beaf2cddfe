-- What a run without earlier state makes of each listing.
-- uses: current_result_pages, evaluate_result_pages
SELECT l.*, page.fetch_id, coalesce(vendors, 0) AS vendors,
       CASE sign(listing_id - min(listing_id) FILTER (vendors > 0) OVER (PARTITION BY bid_id))
           WHEN 1 THEN 'skipped'
           WHEN 0 THEN 'extracted'
           ELSE if(page.fetch_id IS NULL, 'failed', 'empty')
       END AS outcome
FROM listings l
LEFT JOIN current_result_pages page ON page.url = nullif(l.result_page_url, '')
LEFT JOIN (SELECT fetch_id, count(*) AS vendors FROM evaluate_result_pages GROUP BY ALL) yields
       ON yields.fetch_id = page.fetch_id
WHERE bid_id <> ''

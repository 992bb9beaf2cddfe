-- uses: listing_outcomes
SELECT listing_id, bid_id, result_page_url AS url,
       CASE WHEN coalesce(result_page_url, '') = '' THEN 'Missing result_page_url'
            ELSE coalesce(last_error, 'Page not stored') END AS error
FROM listing_outcomes
LEFT JOIN (SELECT url AS result_page_url, last(error ORDER BY fetched_at, fetch_id) AS last_error
           FROM result_pages GROUP BY ALL) USING (result_page_url)
WHERE outcome = 'failed'

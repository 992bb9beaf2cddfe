SELECT listing_id, bid_id, fetch_id, date_sub('second', collected_at, fetched_at) AS delay_seconds,
       fetch_id IS NULL AS overdue
FROM listings
LEFT JOIN (SELECT * FROM result_pages WHERE html IS NOT NULL)
       ON url = result_page_url
      AND fetched_at BETWEEN collected_at AND collected_at + INTERVAL 24 HOUR
WHERE bid_id <> '' AND result_page_url <> ''
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY fetched_at, fetch_id) = 1

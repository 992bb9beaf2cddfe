SELECT bid_id, listing_id, nullif(l.result_page_url, '') AS result_page_url,
       count(*) OVER (PARTITION BY bid_id) AS times_listed,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM past_failures) f
        WHERE f.bid_id = l.bid_id) AS earlier_failures
FROM listings l ANTI JOIN offer_records USING (bid_id)
WHERE bid_id <> ''
QUALIFY row_number() OVER (PARTITION BY bid_id
                           ORDER BY coalesce(l.result_page_url, '') = '', listing_id) = 1

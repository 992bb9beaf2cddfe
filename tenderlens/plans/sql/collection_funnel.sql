-- uses: listing_outcomes, build_offer_records
SELECT date_trunc('month', first_listed)::DATE AS listed_month,
       count(DISTINCT bid_id) AS listed,
       count(DISTINCT bid_id) FILTER (l.result_page_url <> '') AS with_link,
       count(DISTINCT bid_id) FILTER (fetch_id IS NOT NULL) AS with_page,
       count(DISTINCT bid_id) FILTER (row_idx IS NOT NULL) AS with_offers,
       count(DISTINCT bid_id) FILTER (winner_name IS NOT NULL) AS with_winner,
       count(DISTINCT bid_id) FILTER (winner_price IS NOT NULL) AS with_price
FROM (SELECT *, min(collected_at) OVER (PARTITION BY bid_id) AS first_listed
      FROM listing_outcomes) l
LEFT JOIN build_offer_records USING (bid_id)
GROUP BY ALL

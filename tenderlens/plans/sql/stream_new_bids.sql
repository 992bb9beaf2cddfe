-- uses: harvest_listings
SELECT bid_id, snapshot_id, card_idx, item_category, result_page_url, fetched_at AS announced_at
FROM harvest_listings JOIN listing_pages USING (snapshot_id)
QUALIFY row_number() OVER (PARTITION BY bid_id ORDER BY snapshot_id, card_idx) = 1

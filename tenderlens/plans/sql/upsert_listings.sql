-- uses: harvest_listings
WITH known AS (
    SELECT * FROM listings
    WHERE bid_id <> ''
    QUALIFY row_number() OVER (PARTITION BY bid_id ORDER BY collected_at DESC, listing_id DESC) = 1
), cards AS (
    SELECT h.*, fetched_at FROM harvest_listings h JOIN listing_pages USING (snapshot_id)
    QUALIFY row_number() OVER (PARTITION BY bid_id
                               ORDER BY fetched_at DESC, snapshot_id DESC, card_idx DESC) = 1
), merged AS (
    SELECT bid_id, greatest(collected_at, fetched_at) AS seen_at,
           CASE WHEN collected_at IS NULL THEN 'inserted'
                WHEN fetched_at > collected_at THEN 'updated' ELSE 'kept' END AS merge_action,
           [k.item_category, k.buyer_name, k.quantity, k.bid_value, k.award_date,
            k.result_page_url] AS earlier,
           [c.item_category, c.buyer_name, c.quantity, c.bid_value, c.award_date,
            c.result_page_url] AS later
    FROM known k FULL JOIN cards c USING (bid_id)
)
SELECT bid_id, kept[1] AS item_category, kept[2] AS buyer_name, kept[3] AS quantity,
       kept[4] AS bid_value, kept[5] AS award_date, kept[6] AS result_page_url,
       seen_at, merge_action
FROM (
    SELECT *, list_transform(later, lambda field, i: if(
        merge_action = 'inserted' OR merge_action = 'updated' AND field <> '', field, earlier[i]
    )) AS kept
    FROM merged
)

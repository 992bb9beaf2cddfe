-- uses: date_texts
WITH latest AS (
    SELECT * FROM listings
    WHERE bid_id <> ''
    QUALIFY row_number() OVER (PARTITION BY bid_id ORDER BY collected_at DESC, listing_id DESC) = 1
), items AS (
    SELECT DISTINCT bid_id, buyer_name, award_date,
           upper(trim(regexp_replace(piece, '[\t-\r\x1c-\x1f\x{85}\pZ]+', ' ', 'g'))) AS item_name
    FROM (SELECT *, unnest(string_split(item_category, ',')) AS piece FROM latest)
    WHERE item_name <> ''
)
SELECT item_name, count(*) AS bids, count(*) FILTER (in_bid = 1) AS sole_item_bids,
       count(DISTINCT nullif(buyer_name, '')) AS buyers, max(moment) AS last_award_time
FROM (SELECT *, count(*) OVER (PARTITION BY bid_id) AS in_bid FROM items)
LEFT JOIN date_texts ON text = award_date
GROUP BY ALL

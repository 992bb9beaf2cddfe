-- uses: bids
WITH RECURSIVE items AS (
    SELECT DISTINCT bid_id,
           upper(trim(regexp_replace(piece, '[\t-\r\x1c-\x1f\x{85}\pZ]+', ' ', 'g'))) AS item
    FROM (SELECT bid_id, unnest(string_split(item_category, ',')) AS piece FROM bids)
    WHERE item <> ''
), subsets AS (
    SELECT bid_id, item AS bundle, item AS last_item, 1 AS bundle_size FROM items
    UNION ALL
    SELECT bid_id, bundle || ',' || item, item, bundle_size + 1
    FROM subsets JOIN items USING (bid_id)
    WHERE item > last_item
)
SELECT bundle, bundle_size, count(*) AS bids, count(*) / baskets AS support
FROM (SELECT *, count(DISTINCT bid_id) OVER () AS baskets FROM subsets WHERE bundle_size >= 2)
GROUP BY bundle, bundle_size, baskets
HAVING count(*) >= 2 AND 200 * count(*) >= baskets

-- Each bid as its first record describes it.
-- uses: offers
SELECT *,
       count(*) OVER bid AS offers,
       count(DISTINCT vendor_name) OVER bid AS named_vendors,
       organisation <> '' AND office <> '' AS has_buyer,
       CASE WHEN winner_price > 0 AND isfinite(winner_price) THEN winner_price END AS paid,
       CASE WHEN regexp_full_match(quantity, '\d{1,9}')
            THEN nullif(try_cast(quantity AS INTEGER), 0) END AS units
FROM offers
WINDOW bid AS (PARTITION BY bid_id)
QUALIFY record_id = min(record_id) OVER bid

-- uses: offers
WITH lowest AS (
    SELECT bid_id, min(vendor_price) AS quote
    FROM offers
    WHERE vendor_name IS NOT NULL AND vendor_price > 0 AND isfinite(vendor_price)
    GROUP BY bid_id, vendor_name
)
SELECT bid_id, count(*) AS quotes, avg(quote) AS mean_quote,
       stddev_samp(quote) / avg(quote) AS variation, count(*) FILTER (alike > 1) AS identical_quotes
FROM (SELECT *, count(*) OVER (PARTITION BY bid_id, quote) AS alike FROM lowest)
GROUP BY ALL
HAVING quotes >= 3

-- Whether each anomaly rule fires for each record.
-- uses: offers
WITH judged AS (
    SELECT record_id, bid_id, [
        bid_value <= 0,
        winner_price <= 0,
        vendor_price <= 0,
        winner_price > min(vendor_price) OVER bid + 0.01::DOUBLE,
        count(*) FILTER (vendor_rank = 'L1') OVER bid = 0
    ] AS results
    FROM offers
    WINDOW bid AS (PARTITION BY bid_id)
)
SELECT record_id, bid_id, unnest(range(5)) AS rule, unnest(results) AS fires, unnest([
    'Negative/Zero bid_value',
    'Negative/Zero winner_price',
    'Negative/Zero vendor_price',
    'Winner price > minimum vendor price',
    'Missing L1 vendor in bid'
]) AS reason
FROM judged

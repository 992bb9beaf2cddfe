-- One row per bid and named vendor.
-- uses: offers
SELECT bid_id, vendor_name,
       count(*) FILTER (vendor_rank = 'L1') > 0 AS is_first,
       count(*) FILTER (vendor_rank = 'L2') > 0 AS is_second,
       bool_or(rejected) AS rejected
FROM offers
WHERE vendor_name IS NOT NULL
GROUP BY ALL

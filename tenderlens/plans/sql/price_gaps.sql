-- uses: offers
SELECT *, l2_price - l1_price AS gap,
       CASE WHEN l1_price > 0 THEN 100 * gap / l1_price END AS gap_pct
FROM (
    SELECT bid_id, min(vendor_price) FILTER (vendor_rank = 'L1') AS l1_price,
           min(vendor_price) FILTER (vendor_rank = 'L2') AS l2_price
    FROM offers
    GROUP BY ALL
)
WHERE l2_price >= l1_price

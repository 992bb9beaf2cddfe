-- uses: bids, offers
WITH cheapest AS (
    SELECT * FROM offers
    WHERE vendor_price > 0 AND isfinite(vendor_price)
    QUALIFY row_number() OVER (PARTITION BY bid_id ORDER BY vendor_price, record_id) = 1
)
SELECT bid_id, b.winner_name, b.winner_price, c.vendor_name AS cheapest_vendor,
       c.vendor_price AS cheapest_price, paid - c.vendor_price AS extra_cost,
       c.rejected AS was_rejected
FROM bids b JOIN cheapest c USING (bid_id)
WHERE paid > c.vendor_price + 0.01::DOUBLE

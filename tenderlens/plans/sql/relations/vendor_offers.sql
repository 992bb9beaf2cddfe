-- The true counts behind the estimates of approx_frequent_bidders.
-- uses: offers
SELECT vendor_name, count(*) AS offers FROM offers WHERE vendor_name IS NOT NULL GROUP BY ALL

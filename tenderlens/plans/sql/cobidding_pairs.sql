-- uses: entries, bids
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY vendor_name) AS entered FROM entries)
SELECT a.vendor_name AS vendor_a, b.vendor_name AS vendor_b, count(*) AS shared_bids,
       a.entered AS bids_a, b.entered AS bids_b,
       count(*) / (a.entered + b.entered - count(*)) AS overlap,
       count(*) FILTER (winner_name = a.vendor_name) AS wins_a,
       count(*) FILTER (winner_name = b.vendor_name) AS wins_b
FROM counted a JOIN counted b USING (bid_id) JOIN bids USING (bid_id)
WHERE a.vendor_name < b.vendor_name
GROUP BY a.vendor_name, b.vendor_name, a.entered, b.entered
HAVING shared_bids >= 3

-- uses: cobidding_pairs, entries
WITH RECURSIVE ties AS (
    SELECT unnest([vendor_a, vendor_b]) AS vendor_name, unnest([vendor_b, vendor_a]) AS partner
    FROM cobidding_pairs
    WHERE 5 * shared_bids >= 2 * (bids_a + bids_b - shared_bids)
), reached AS (
    SELECT vendor_name, vendor_name AS other FROM ties
    UNION
    SELECT r.vendor_name, t.partner FROM reached r JOIN ties t ON t.vendor_name = r.other
), members AS (
    SELECT vendor_name, min(other) AS ring_name, count(*) AS ring_size FROM reached GROUP BY ALL
), meetings AS (
    SELECT ring_name, bid_id, count(*) AS present
    FROM members JOIN entries USING (vendor_name)
    GROUP BY ALL
)
SELECT m.*,
       (SELECT count(*) FROM ties WHERE vendor_name = m.vendor_name) AS tied_vendors,
       (SELECT count(*) FROM meetings WHERE ring_name = m.ring_name AND present > 1) AS ring_bids
FROM members m

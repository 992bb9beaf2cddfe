-- uses: entries
WITH leads AS (
    SELECT a.vendor_name AS leader, b.vendor_name AS follower, count(*) AS times
    FROM entries a JOIN entries b USING (bid_id)
    WHERE a.is_first AND b.is_second
    GROUP BY ALL
)
SELECT a.leader AS vendor_a, b.leader AS vendor_b, a.times AS a_leads, b.times AS b_leads,
       least(a.times, b.times) / greatest(a.times, b.times) AS balance
FROM leads a JOIN leads b ON b.leader = a.follower AND b.follower = a.leader
WHERE a.leader < b.leader

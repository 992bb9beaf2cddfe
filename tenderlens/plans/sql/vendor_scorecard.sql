-- uses: entries, bids
SELECT e.vendor_name, count(*) AS bids, count(*) FILTER (e.vendor_name = winner_name) AS wins,
       count(*) FILTER (is_second) AS second_places, count(*) FILTER (e.rejected) AS rejections,
       wins / count(*) AS win_rate,
       coalesce(sum(paid) FILTER (e.vendor_name = winner_name), 0) AS won_value
FROM entries e JOIN bids USING (bid_id)
GROUP BY e.vendor_name

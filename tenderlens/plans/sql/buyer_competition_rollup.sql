-- uses: bids
SELECT depth::INTEGER AS depth,
       if(depth >= 1, coalesce(ministry, ''), '*') AS ministry,
       if(depth >= 2, coalesce(department, ''), '*') AS department,
       if(depth >= 3, coalesce(organisation, ''), '*') AS organisation,
       count(*) AS bids, avg(offers) AS avg_bidders,
       100 * count(*) FILTER (offers = 1) / count(*) AS single_bidder_pct,
       100 * count(*) FILTER (offers > 3) / count(*) AS above_3_bidders_pct,
       coalesce(sum(paid), 0) AS awarded_value
FROM (SELECT *, unnest(range(4)) AS depth FROM bids)
GROUP BY ALL

-- The sorted gaps whose quantiles approx_gap_quantiles estimates.
-- uses: bids, price_gaps
SELECT coalesce(ministry, '') AS ministry, list(gap ORDER BY gap) AS gaps
FROM bids JOIN price_gaps USING (bid_id)
WHERE isfinite(gap)
GROUP BY ALL

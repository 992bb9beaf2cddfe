-- uses: rule_results
SELECT record_id, bid_id, string_agg(reason, '; ' ORDER BY rule) AS anomaly_reason
FROM rule_results
WHERE fires
GROUP BY ALL

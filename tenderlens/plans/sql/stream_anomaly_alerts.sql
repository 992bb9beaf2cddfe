-- uses: rule_results
SELECT bid_id, reason, count(*) AS flagged_records, min(record_id) AS first_record_id
FROM rule_results
WHERE fires
GROUP BY ALL

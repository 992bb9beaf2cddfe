-- uses: build_offer_records
SELECT f.*,
       CASE WHEN saved > 0 THEN 'already_saved'
            WHEN built > 0 THEN 'recovered' ELSE 'open' END AS outcome,
       if(outcome = 'recovered', built, 0) AS offers_added
FROM (
    SELECT bid_id, count(*) AS attempts, max(failed_at) AS last_failed_at,
           first(error ORDER BY failed_at DESC, error) AS last_error
    FROM (SELECT DISTINCT * FROM past_failures)
    WHERE bid_id <> ''
    GROUP BY ALL
) f
LEFT JOIN (SELECT bid_id, count(*) AS saved FROM offer_records GROUP BY ALL) USING (bid_id)
LEFT JOIN (SELECT bid_id, count(*) AS built FROM build_offer_records GROUP BY ALL) USING (bid_id)

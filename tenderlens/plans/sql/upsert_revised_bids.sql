-- uses: offers, build_offer_records
SELECT bid_id,
       CASE WHEN revised.size IS NULL THEN 'kept'
            WHEN saved.size IS NULL THEN 'inserted' ELSE 'replaced' END AS merge_action,
       coalesce(saved.size, 0) AS offers_before, coalesce(revised.size, saved.size) AS offers_after,
       saved.lowest AS lowest_price_before,
       if(merge_action = 'kept', saved.lowest, revised.lowest) AS lowest_price_after
FROM (SELECT bid_id, count(*) AS size, min(vendor_price) AS lowest FROM offers GROUP BY ALL) saved
FULL JOIN (SELECT bid_id, count(*) AS size, min(vendor_price) AS lowest
           FROM build_offer_records GROUP BY ALL) revised USING (bid_id)

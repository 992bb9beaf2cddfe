-- uses: offers, bids
WITH compared AS (
    SELECT bid_id, o.record_id,
           unnest([
               'item_category', 'award_date', 'bid_value', 'winner_name', 'winner_price'
           ]) AS field,
           unnest([
               o.item_category IS DISTINCT FROM b.item_category,
               o.award_date IS DISTINCT FROM b.award_date,
               o.bid_value IS DISTINCT FROM b.bid_value,
               o.winner_name IS DISTINCT FROM b.winner_name,
               o.winner_price IS DISTINCT FROM b.winner_price
           ]) AS differs
    FROM offers o JOIN bids b USING (bid_id)
)
SELECT bid_id, field, count(*) AS differing_records, min(record_id) AS first_record_id
FROM compared
WHERE differs
GROUP BY ALL

-- The true counts behind the estimates of approx_vendor_reach.
-- uses: offers
SELECT coalesce(ministry, '') AS ministry, award_period, count(*) AS offers,
       count(DISTINCT vendor_name) AS vendors, count(DISTINCT bid_id) AS bids
FROM (
    SELECT *, unnest(
        ['all', coalesce(year(award_date) || '-Q' || quarter(award_date), 'undated')]
    ) AS award_period
    FROM offers
)
GROUP BY ALL

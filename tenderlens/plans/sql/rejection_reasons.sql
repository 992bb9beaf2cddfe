-- uses: offers
WITH reasons AS (
    SELECT coalesce(ministry, '') AS ministry,
           lower(trim(regexp_replace(remarks, '[\t-\r\x1c-\x1f\x{85}\pZ]+', ' ', 'g'))) AS reason,
           count(*) OVER (PARTITION BY coalesce(ministry, '')) AS total
    FROM offers
    WHERE rejected
)
SELECT ministry,
       row_number() OVER (PARTITION BY ministry ORDER BY count(*) DESC, reason)::INTEGER AS place,
       reason, count(*) AS offers, 100 * count(*) / total AS share_pct
FROM reasons
WHERE reason <> ''
GROUP BY ministry, reason, total
QUALIFY place <= 10

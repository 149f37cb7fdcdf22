WITH listings AS (
    SELECT ml_num, max(snapshot_date) AS seen, max({{num(days_on_mkt)}}) AS days,
           (SELECT min(town) FROM listing_history l WHERE l.ml_num = h.ml_num
            AND l.snapshot_date = (SELECT max(snapshot_date) FROM listing_history m WHERE m.ml_num = h.ml_num)) AS town
    FROM listing_history h GROUP BY ml_num
), aged AS (
    SELECT town, days, seen < (SELECT max(snapshot_date) FROM listing_history) - INTERVAL 30 DAY AS is_delisted
    FROM listings WHERE days IS NOT NULL
), steps AS (
    SELECT town, days, count(*) AS delisted,
           (SELECT count(*) FROM aged b WHERE b.town = a.town AND b.days >= a.days) AS at_risk
    FROM aged a WHERE is_delisted GROUP BY town, days
)
SELECT town, days, at_risk, delisted,
       product(1 - delisted / at_risk) OVER (PARTITION BY town ORDER BY days) AS share_left
FROM steps

WITH daily AS (
    SELECT ml_num, snapshot_date, min({{num(last_price)}}) AS price
    FROM listing_history GROUP BY ml_num, snapshot_date
), drops AS (
    SELECT ml_num, snapshot_date FROM (
        SELECT ml_num, snapshot_date, price < lag(price) OVER (PARTITION BY ml_num ORDER BY snapshot_date) AS dropped
        FROM daily WHERE price IS NOT NULL
    ) WHERE dropped
), placed AS (
    SELECT DISTINCT town, ml_num, snapshot_date FROM listing_history
), active AS (
    SELECT town, CAST(date_trunc('week', snapshot_date) AS DATE) AS week_start, count(DISTINCT ml_num) AS active_listings
    FROM placed GROUP BY 1, 2
), dropped AS (
    SELECT p.town, CAST(date_trunc('week', p.snapshot_date) AS DATE) AS week_start, count(DISTINCT p.ml_num) AS listings_dropped
    FROM placed p JOIN drops d USING (ml_num, snapshot_date) GROUP BY 1, 2
)
SELECT a.town, a.week_start, a.active_listings,
       coalesce(d.listings_dropped, 0) AS listings_dropped,
       coalesce(d.listings_dropped, 0) / a.active_listings AS drop_share
FROM active a LEFT JOIN dropped d USING (town, week_start)

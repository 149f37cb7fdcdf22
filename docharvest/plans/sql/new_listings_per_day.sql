WITH firsts AS (
    SELECT ml_num, min(snapshot_date) AS first_date FROM listing_history GROUP BY ml_num
), active AS (
    SELECT snapshot_date, count(DISTINCT ml_num) AS active_listings FROM listing_history GROUP BY snapshot_date
)
SELECT a.snapshot_date,
       (SELECT count(*) FROM firsts f WHERE f.first_date = a.snapshot_date) AS new_listings,
       a.active_listings
FROM active a

SELECT town, CAST(date_trunc('month', snapshot_date) AS DATE) AS month,
       CAST(count(DISTINCT ml_num) AS DOUBLE) AS approx_listings
FROM listing_history
GROUP BY 1, 2

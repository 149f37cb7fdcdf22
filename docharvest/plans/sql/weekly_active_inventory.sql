SELECT CAST(date_trunc('week', snapshot_date) AS DATE) AS week_start, county,
       count(DISTINCT ml_num) AS listings
FROM listing_history
GROUP BY 1, 2

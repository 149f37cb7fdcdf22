SELECT county, town,
       CASE grouping(county, town) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS level,
       count(DISTINCT ml_num) AS listings
FROM listing_history
GROUP BY ROLLUP (county, town)

WITH daily AS (
    SELECT ml_num, snapshot_date,
           min({{num(last_price)}}) AS price,
           max({{num(days_on_mkt)}}) AS dom
    FROM listing_history GROUP BY ml_num, snapshot_date
), towns AS (
    SELECT DISTINCT snapshot_date, town, ml_num FROM listing_history
)
SELECT t.snapshot_date, t.town, count(*) AS listings,
       min(d.price) AS min_price, max(d.price) AS max_price,
       avg(d.price) AS avg_price, avg(d.dom) AS avg_days_on_mkt
FROM towns t JOIN daily d USING (ml_num, snapshot_date)
GROUP BY t.snapshot_date, t.town

WITH daily AS (
    SELECT ml_num, snapshot_date, min({{num(last_price)}}) AS price
    FROM listing_history GROUP BY ml_num, snapshot_date
), prices AS (
    SELECT ml_num, min({{num(last_price)}}) AS min_price, max({{num(last_price)}}) AS max_price
    FROM listing_history GROUP BY ml_num
)
SELECT d.ml_num, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       count(*) AS snapshots,
       arg_min(price, snapshot_date) FILTER (WHERE price IS NOT NULL) AS first_price,
       arg_max(price, snapshot_date) FILTER (WHERE price IS NOT NULL) AS latest_price,
       any_value(p.min_price) AS min_price, any_value(p.max_price) AS max_price
FROM daily d JOIN prices p USING (ml_num)
GROUP BY d.ml_num

WITH daily AS (
    SELECT ml_num, snapshot_date, min({{num(last_price)}}) AS price
    FROM listing_history GROUP BY ml_num, snapshot_date
), flagged AS (
    SELECT ml_num, snapshot_date, price,
           CASE WHEN lag(price) OVER w IS NULL OR lag(price) OVER w <> price THEN 1 ELSE 0 END AS starts_run
    FROM daily WHERE price IS NOT NULL
    WINDOW w AS (PARTITION BY ml_num ORDER BY snapshot_date)
), numbered AS (
    SELECT *, sum(starts_run) OVER (PARTITION BY ml_num ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS run
    FROM flagged
), runs AS (
    SELECT ml_num, run, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to,
           any_value(price) AS last_price, count(*) AS snapshots
    FROM numbered GROUP BY ml_num, run
)
SELECT ml_num, valid_from, valid_to, last_price, snapshots,
       run = max(run) OVER (PARTITION BY ml_num) AS is_current
FROM runs

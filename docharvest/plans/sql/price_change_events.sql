WITH daily AS (
    SELECT ml_num, snapshot_date, min({{num(last_price)}}) AS price
    FROM listing_history GROUP BY ml_num, snapshot_date
), stepped AS (
    SELECT ml_num, snapshot_date,
           lag(snapshot_date) OVER w AS previous_date,
           lag(price) OVER w AS previous_price,
           price AS last_price
    FROM daily WHERE price IS NOT NULL
    WINDOW w AS (PARTITION BY ml_num ORDER BY snapshot_date)
)
SELECT ml_num, snapshot_date, previous_date, previous_price, last_price,
       last_price - previous_price AS change
FROM stepped
WHERE previous_price IS NOT NULL AND previous_price <> last_price

WITH daily AS (
    SELECT ml_num, snapshot_date,
           min({{num(last_price)}}) AS last_price,
           max({{num(original_lp)}}) AS original_lp
    FROM listing_history GROUP BY ml_num, snapshot_date
), newest AS (
    SELECT ml_num, max(snapshot_date) AS snapshot_date FROM listing_history GROUP BY ml_num
)
SELECT d.ml_num, d.snapshot_date, d.last_price, d.original_lp,
       100.0::DOUBLE * (d.original_lp - d.last_price) / d.original_lp AS reduction_pct
FROM daily d JOIN newest n USING (ml_num, snapshot_date)
WHERE d.last_price IS NOT NULL AND d.original_lp IS NOT NULL AND d.last_price < d.original_lp

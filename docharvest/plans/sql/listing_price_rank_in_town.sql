WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ml_num ORDER BY snapshot_date DESC, {{fields}}) AS rn
        FROM listing_history
    ) WHERE rn = 1
), priced AS (
    SELECT ml_num, town, {{num(last_price)}} AS last_price FROM latest
)
SELECT ml_num, town, last_price,
       CAST(dense_rank() OVER (PARTITION BY town ORDER BY last_price DESC) AS INTEGER) AS price_rank
FROM priced
WHERE last_price IS NOT NULL

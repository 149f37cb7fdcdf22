WITH history AS (
    SELECT ml_num, town, snapshot_date, CAST(date_trunc('month', snapshot_date) AS DATE) AS month, {{num(last_price)}} AS price
    FROM listing_history
), spans AS (
    SELECT ml_num, min(month) AS first_month, max(month) AS last_month FROM history GROUP BY ml_num
), prices AS (
    SELECT ml_num, month, min(price) AS price
    FROM history h
    WHERE price IS NOT NULL AND snapshot_date = (
        SELECT max(snapshot_date) FROM history l WHERE l.ml_num = h.ml_num AND l.month = h.month AND l.price IS NOT NULL
    )
    GROUP BY ml_num, month
), placed AS (
    SELECT DISTINCT month, town, ml_num FROM history
)
SELECT p.month, p.town, count(*) AS active,
       CASE WHEN p.month > (SELECT min(month) FROM history) THEN count(*) FILTER (s.first_month = p.month) END AS new_listings,
       CASE WHEN p.month < (SELECT max(month) FROM history) THEN count(*) FILTER (s.last_month = p.month) END AS delisted,
       CAST(median(own.price) AS DOUBLE) AS median_price,
       avg(own.price / before.price) FILTER (before.price > 0) AS price_trend
FROM placed p
JOIN spans s USING (ml_num)
LEFT JOIN prices own ON own.ml_num = p.ml_num AND own.month = p.month
LEFT JOIN prices before ON before.ml_num = p.ml_num AND before.month = p.month - INTERVAL 1 MONTH
GROUP BY p.month, p.town

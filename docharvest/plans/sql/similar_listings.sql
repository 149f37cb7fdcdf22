WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ml_num ORDER BY snapshot_date DESC, {{fields}}) AS rn
        FROM listing_history
    ) WHERE rn = 1
), used AS (
    SELECT ml_num, town, {{num(last_price)}} AS price, {{num(bedrooms)}} AS beds FROM latest
), ranked AS (
    SELECT a.ml_num,
           row_number() OVER (PARTITION BY a.ml_num ORDER BY abs(a.price - b.price), b.ml_num) AS similarity_rank,
           b.ml_num AS similar_ml_num, a.price AS last_price, b.price AS similar_price
    FROM used a JOIN used b ON a.town = b.town AND a.beds = b.beds AND a.ml_num <> b.ml_num
    WHERE a.price IS NOT NULL AND b.price IS NOT NULL
)
SELECT * FROM ranked WHERE similarity_rank <= 5

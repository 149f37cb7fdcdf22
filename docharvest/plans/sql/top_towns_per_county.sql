WITH counts AS (
    SELECT county, town, count(DISTINCT ml_num) AS listings FROM listing_history GROUP BY county, town
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY county ORDER BY listings DESC, town ASC) AS town_rank FROM counts
)
SELECT county, town, listings, town_rank FROM ranked WHERE town_rank <= 3

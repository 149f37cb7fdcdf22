WITH present AS (
    SELECT DISTINCT snapshot_date AS d, ml_num FROM listing_history
), dates AS (
    SELECT d, lag(d) OVER (ORDER BY d) AS p FROM (SELECT DISTINCT d FROM present)
)
SELECT s.d AS snapshot_date, s.p AS previous_date,
       (SELECT count(*) FROM present x
         WHERE x.d = s.p
           AND NOT EXISTS (SELECT 1 FROM present y WHERE y.d = s.d AND y.ml_num = x.ml_num)) AS removed,
       (SELECT count(*) FROM present x
         WHERE x.d = s.d
           AND NOT EXISTS (SELECT 1 FROM present y WHERE y.d = s.p AND y.ml_num = x.ml_num)
           AND EXISTS (SELECT 1 FROM present z WHERE z.d < s.p AND z.ml_num = x.ml_num)) AS returned
FROM dates s
WHERE s.p IS NOT NULL

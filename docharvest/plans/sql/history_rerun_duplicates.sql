SELECT snapshot_date, ml_num, count(*) AS copies, count(DISTINCT [{{fields}}]) AS versions
FROM listing_history
GROUP BY snapshot_date, ml_num
HAVING count(*) >= 2

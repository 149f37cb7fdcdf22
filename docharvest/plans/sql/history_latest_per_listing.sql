SELECT DISTINCT snapshot_date, ml_num, [{{fields}}] AS fields
FROM listing_history h
WHERE snapshot_date = (SELECT max(snapshot_date) FROM listing_history h2 WHERE h2.ml_num = h.ml_num)

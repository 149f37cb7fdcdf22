WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ml_num ORDER BY snapshot_date DESC, {{fields}}) AS rn
        FROM listing_history
    ) WHERE rn = 1
), pieces AS (
    SELECT ml_num, string_split(image_urls, '||') AS parts FROM latest
), numbered AS (
    SELECT ml_num, parts, unnest(generate_series(1, len(parts))) AS i FROM pieces
)
SELECT ml_num, CAST(i AS INTEGER) AS photo_no, parts[i] AS url
FROM numbered
WHERE parts[i] <> ''

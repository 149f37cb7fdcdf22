WITH cells AS (
    SELECT field, v FROM listing_history UNPIVOT INCLUDE NULLS (v FOR field IN ({{fields}}))
), total AS (
    SELECT count(*) AS n FROM listing_history
)
SELECT field, any_value(total.n) AS rows,
       count(*) FILTER (WHERE v IS NULL OR regexp_replace(v, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') IN ('', 'empty', 'nan')) AS missing,
       1.0::DOUBLE - count(*) FILTER (WHERE v IS NULL OR regexp_replace(v, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') IN ('', 'empty', 'nan')) / any_value(total.n) AS fill_rate
FROM cells, total
GROUP BY field

WITH per_page AS (
    SELECT page_id, count(*) AS copies, any_value(http_status) AS http_status, any_value(html) AS html
    FROM portal_pages GROUP BY page_id
), reasons AS (
    SELECT page_id, copies,
           CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http_error'
                WHEN html IS NULL OR html = '' THEN 'no_html'
                WHEN NOT regexp_matches(regexp_replace(html, '<!--(?s:.*?)(?:-->|$)', '', 'g'), '(?is)<title(?:\s[^>]*)?>') THEN 'no_title'
           END AS reason
    FROM per_page
)
SELECT page_id, reason IS NULL AS valid, reason, copies FROM reasons

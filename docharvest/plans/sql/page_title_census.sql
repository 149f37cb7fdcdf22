WITH pages AS (
    SELECT DISTINCT page_id, captured_at, http_status, html FROM portal_pages
), titled AS (
    SELECT page_id, captured_at, http_status,
           regexp_replace(html, '<!--(?s:.*?)-->', '', 'g') AS body
    FROM pages
)
SELECT CAST(captured_at AS DATE) AS day,
       CASE WHEN regexp_matches(body, '(?is)<title(?:\s[^>]*)?>(.*?)</title\s*>')
            THEN trim(regexp_replace(regexp_extract(body, '(?is)<title(?:\s[^>]*)?>(.*?)</title\s*>', 1), '\s+', ' ', 'g'))
       END AS title,
       count(*) AS page_count,
       count(*) FILTER (WHERE http_status <> 200) AS failed_count
FROM titled
GROUP BY 1, 2

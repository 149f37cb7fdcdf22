WITH titled AS (
    SELECT page_id, url,
           regexp_replace(html, '<!--(?s:.*?)-->', '', 'g') AS body
    FROM portal_pages WHERE html IS NOT NULL
), extracted AS (
    SELECT page_id, url,
           CASE WHEN regexp_matches(body, '(?is)<title(?:\s[^>]*)?>(.*?)</title\s*>')
                THEN trim(regexp_replace(regexp_extract(body, '(?is)<title(?:\s[^>]*)?>(.*?)</title\s*>', 1), '\s+', ' ', 'g'))
           END AS title
    FROM titled
)
SELECT DISTINCT page_id, url, title FROM extracted WHERE title = 'Customer Report'

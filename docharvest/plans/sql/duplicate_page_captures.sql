SELECT page_id, count(*) AS copies,
       count(DISTINCT (page_id, session_id, account, url, captured_at, arrived_at, http_status, html)) = 1 AS identical
FROM portal_pages
GROUP BY page_id
HAVING count(*) >= 2

WITH pages AS (
    SELECT DISTINCT page_id, session_id, account, captured_at, http_status, html FROM portal_pages
), titled AS (
    SELECT page_id, session_id, account, CAST(captured_at AS DATE) AS day,
           http_status IS DISTINCT FROM 200 AS failed,
           http_status = 200 AND html IS NOT NULL AS ok,
           CASE WHEN regexp_matches(regexp_replace(html, '<!--(?s:.*?)-->', '', 'g'), '(?is)<title(?:\s[^>]*)?>(.*?)</title\s*>')
                THEN trim(regexp_replace(regexp_extract(regexp_replace(html, '<!--(?s:.*?)-->', '', 'g'),
                          '(?is)<title(?:\s[^>]*)?>(.*?)</title\s*>', 1), '\s+', ' ', 'g'))
           END AS title
    FROM pages
), kinds AS (
    SELECT session_id, account, day, failed,
           coalesce(ok AND title = 'Dashboard | Agent Hub', false) AS is_landing,
           coalesce(ok AND title = 'Customer Report', false) AS is_report
    FROM titled
), sessions AS (
    SELECT session_id, max(CAST(is_report AS INTEGER)) AS session_has_report
    FROM kinds WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT k.account, k.day,
       count(*) FILTER (WHERE k.is_landing) AS landing_pages,
       count(*) FILTER (WHERE k.is_report) AS report_pages,
       count(*) FILTER (WHERE k.failed) AS failed_captures,
       count(DISTINCT CASE WHEN k.is_landing AND k.session_id IS NOT NULL AND s.session_has_report = 0 THEN k.session_id END) AS orphan_sessions
FROM kinds k LEFT JOIN sessions s USING (session_id)
GROUP BY k.account, k.day

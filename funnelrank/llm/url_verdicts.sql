-- Each page's longest fitting rule. Without one, a page is blocked if a word in its host's name is unwanted.
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
split AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT
    page_id, s.host, s.path,
    r.host || r.path AS rule,
    CASE
        WHEN r.verdict IS NOT NULL THEN r.verdict
        WHEN regexp_matches(s.host, '(^|[.-])(adult|porn|xxx|bets|betting|casino|poker|pills|ads|spam)([.-]|$)')
            THEN 'block'
        ELSE 'allow'
    END AS verdict
FROM split AS s LEFT JOIN rules AS r ON ends_with('.' || s.host, '.' || r.host) AND starts_with(s.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1

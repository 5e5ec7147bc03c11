-- The words of each document that lie in a ten-word window of a benchmark item, or in the whole of a shorter item.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(${lowered_text}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
),
items AS (
    SELECT item_id, regexp_extract_all(${lowered_text}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM benchmark
),
windows AS (
    SELECT item_id, unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS words
    FROM items
    WHERE len(words) > 0
),
places AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest([words[i + 1:i + 10] FOR i IN range(len(words))]) AS ahead
    FROM texts
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
    FROM places, (SELECT DISTINCT len(words) AS size FROM windows), windows
    WHERE ahead[1:size] = words
)
SELECT
    doc_id, n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words

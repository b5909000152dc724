-- uses: document_words
WITH placed AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM document_words
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT doc, word, place, count(phrase) OVER (PARTITION BY phrase) > 1 AS repeated FROM windows
), kept AS (
    SELECT doc, word, place FROM counted
    QUALIFY NOT bool_or(repeated) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING)
), joined AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM kept
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM document_words LEFT JOIN joined USING (doc)

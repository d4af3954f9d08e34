WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM {{lowered_documents}}
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), ahead AS (
    SELECT doc_id, place, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) || ' ' AS words
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), phrases (phrase, label) AS (
    VALUES ('cc by ', 'cc-by'), ('general public license ', 'gpl'), ('all rights reserved ', 'reserved')
), found AS (
    SELECT doc_id, place, label FROM ahead JOIN phrases ON starts_with(words, phrase)
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
GROUP BY doc_id, n_words

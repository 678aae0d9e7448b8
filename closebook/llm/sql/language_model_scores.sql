WITH texts AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words FROM documents
),
places AS (
    SELECT doc_id, place, word, lag(word) OVER own AS last_word, lag(word, 2) OVER own AS word_before
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
),
elsewhere AS (
    SELECT doc_id, place, count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS all_words,
           count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY doc_id, word) AS unigrams,
           count(last_word) OVER (PARTITION BY last_word, word)
               - count(last_word) OVER (PARTITION BY doc_id, last_word, word) AS bigrams,
           count(word_before) OVER (PARTITION BY word_before, last_word, word)
               - count(word_before) OVER (PARTITION BY doc_id, word_before, last_word, word) AS trigrams
    FROM places
),
scored AS (
    SELECT doc_id, unigrams = 0 AS is_unseen,
           least(place, 3) - sign(unigrams) - sign(bigrams) - sign(trigrams) AS backoffs,
           CASE WHEN trigrams > 0 THEN trigrams / lag(bigrams) OVER own
                WHEN bigrams > 0 THEN bigrams / lag(unigrams) OVER own
                WHEN unigrams > 0 THEN unigrams / all_words
                ELSE 1 / (all_words + 1) END AS ratio
    FROM elsewhere
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(ratio) AS n_words, coalesce(sum(backoffs), 0) AS n_backoffs,
       count(*) FILTER (is_unseen) AS n_unseen,
       coalesce(sum(log10(ratio * pow(0.4, backoffs))), 0) AS log10_score,
       pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM texts
LEFT JOIN scored USING (doc_id)
GROUP BY doc_id

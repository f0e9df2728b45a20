WITH parsed AS (
    SELECT doc_id, text,
           regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(text, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), runs AS (
    SELECT doc_id, place,
           word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parsed)
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), repeated_runs AS (
    SELECT doc_id, place FROM runs WHERE run IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_covered
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM repeated_runs)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed
           AND word_chars BETWEEN 3 * n_words AND 10 * n_words
           AND 100 * n_symbols <= 10 * n_words
           AND 100 * len([w FOR w IN words IF regexp_matches(w, '\p{L}')]) >= 80 * n_words
           AND 100 * len([w FOR w IN words IF w ~ '\p{Lu}{2}\P{Ll}*']) <= 50 * n_words
           AND 100 * n_dup_lines <= 50 * len(lines)
           AND 100 * len([l FOR l IN lines IF l ~ '[\x20\x09-\x0D]*[-*•].*']) <= 90 * len(lines)
           AND 100 * len([l FOR l IN lines IF l ~ '.*(\.\.\.|…)[ \t\r]*']) <= 30 * len(lines)
           AS kept
FROM parsed LEFT JOIN repeats USING (doc_id)

"""DuckDB SQL reference implementations of this package's results. Tests run them against a `documents` view."""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
           )), '[^\x20\x09]+') AS words
    FROM documents
), windows AS (
    SELECT lang, unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three FROM pieces
), counts AS MATERIALIZED (
    SELECT lang, phrase, count(*) AS f
    FROM (SELECT lang, unnest([one, one || ' ' || two, one || ' ' || two || ' ' || three]) AS phrase FROM windows)
    WHERE phrase IS NOT NULL
    GROUP BY ALL HAVING f >= 10
), cuts AS MATERIALIZED (
    SELECT lang, phrase, a, k, array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS tail
    FROM (SELECT *, f AS a, string_split(phrase, ' ') AS words, unnest(range(1, len(words))) AS k FROM counts)
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, heads.f AS l, tails.f AS r,
           CAST(CAST(a AS HUGEINT) * a * 1000000 // (CAST(l AS HUGEINT) * r) AS BIGINT) AS score
    FROM cuts
    JOIN counts heads ON heads.lang = cuts.lang AND heads.phrase = head
    JOIN counts tails ON tails.lang = cuts.lang AND tails.phrase = tail
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
JOIN (SELECT lang, count(*) AS n FROM windows GROUP BY lang) USING (lang)
LEFT JOIN (
    SELECT lang, phrase, max(a) AS longer FROM (SELECT lang, a, unnest([head, tail]) AS phrase FROM cuts) GROUP BY ALL
) USING (lang, phrase)
WHERE 100 * coalesce(longer, 0) < 50 * a
QUALIFY rank <= 2000
"""

LETTER_RUNS = r"""(
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z\x{C0}-\x{FF}]+')) AS word
    FROM documents
)"""


def build_variants_sql(occurrences: str) -> str:
    """Build the spelling variants query, matching neighbours by single-letter deletion rather than letter counts."""
    return f"""
    WITH RECURSIVE words AS MATERIALIZED (
        SELECT word, count(*) AS n FROM {occurrences} WHERE length(word) >= 6 GROUP BY word HAVING n >= 5
    ), shortened AS MATERIALIZED (
        SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
        FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
    ), pairs AS (
        SELECT one.word, two.word AS near FROM shortened one JOIN shortened two USING (place, rest)
        WHERE one.word <> two.word
        UNION SELECT word, rest FROM shortened
        UNION SELECT rest, word FROM shortened
    ), best AS (
        SELECT pairs.word, count(*) AS n_near, first(near ORDER BY n DESC, near) AS form, max(n) AS form_n
        FROM pairs JOIN words ON words.word = near GROUP BY ALL
    ), forms AS MATERIALIZED (
        SELECT word, n, coalesce(n_near, 0) AS n_near,
               CASE WHEN form_n >= 5 * n THEN form END AS form, CASE WHEN form_n >= 5 * n THEN form_n END AS form_n
        FROM words LEFT JOIN best USING (word)
    ), chains AS (
        SELECT word, word AS root, form AS further FROM forms
        UNION ALL SELECT chains.word, forms.word, form FROM chains JOIN forms ON forms.word = further
    )
    SELECT word, form, root, n, n_near, form_n FROM forms JOIN chains USING (word) WHERE further IS NULL
    """


WORD_VARIANTS = build_variants_sql(LETTER_RUNS)

"""DuckDB reference queries for the corpus jobs whose results can be expressed in SQL."""

_WORDS_CTE = r"""
worded AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""


def _build_windows_cte(width: int) -> str:
    """Build CTEs for each word with its position, and the window of up to ``width`` words starting at each position."""
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER onward" for offset in range(width)
    )
    return f"""{_WORDS_CTE},
placed AS (SELECT doc_id, len(words) AS n, unnest(range(len(words))) + 1 AS place, unnest(words) AS word FROM worded),
stretches AS (
    SELECT doc_id, place AS start, place + {width - 1} <= n AS is_whole, concat_ws(' ', {lead_exprs}) AS content
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
windows AS (SELECT * FROM stretches WHERE is_whole)"""


QUALITY_VERDICTS = rf"""
WITH {_build_windows_cte(8)},
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM repeated) GROUP BY doc_id
),
measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered.n, 0) AS n_repeat_words,
           len(regexp_extract_all(text, '[\pL\pM]')) AS n_letters,
           len(regexp_extract_all(text, '\p{{Lu}}')) AS n_capitals,
           len([pair FOR pair IN list_zip(words, words[2:]) IF pair[1] = pair[2]]) AS n_stutters
    FROM worded LEFT JOIN covered USING (doc_id)
),
ledger AS (
    SELECT *, (n_words < 20)::BIGINT
        + 2 * (100 * n_repeat_words > 30 * n_words)::INT
        + 4 * (10 * n_symbols > n_words)::INT
        + 8 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::INT
        + 16 * (2 * n_dup_lines > len(lines))::INT
        + 32 * (2 * n_letters < word_chars)::INT
        + 64 * (5 * n_capitals > 3 * n_letters)::INT
        + 128 * (10 * n_stutters > 3 * n_words)::INT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failure_bits % 4 > 0 AS base_failed, failure_bits = 0 AS kept, failure_bits, 2 AS policy_version
FROM ledger
"""

EXACT_COPIES = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE {_build_windows_cte(5)},
shingles AS (
    SELECT DISTINCT doc_id, translate(content, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM stretches WHERE is_whole OR start = 1
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n + b.n - shared)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
"""

REPEATED_PASSAGES = f"""
WITH {_build_windows_cte(20)},
later AS (
    SELECT doc_id, start FROM windows QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, start) > 1
),
removed AS (SELECT doc_id, unnest(range(start, start + 20)) AS place FROM later),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""

SOURCE_DIVERGENCE = r"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
uses AS (
    SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
),
kept AS (SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT doc_id) >= 3),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, count(doc_id)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
),
own AS (SELECT *, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p FROM counts),
usual AS (
    SELECT lang, term, 1 + 1000000000 * (sum(n) + 1) // sum(sum(n) + 1) OVER (PARTITION BY lang) AS q
    FROM counts GROUP BY lang, term
),
cells AS (
    SELECT lang, a.source, 'pair' AS part, b.source AS item, (a.p - b.p) * (a.p - b.p) // b.p AS f
    FROM own a JOIN own b USING (lang, term) WHERE a.source <> b.source
    UNION ALL
    SELECT lang, a.source, 'pair', b.source, 0 FROM sources a JOIN sources b USING (lang) WHERE a.source <> b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q
    FROM own JOIN usual USING (lang, term) WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM (SELECT lang, source, part, item, sum(f)::BIGINT AS value FROM cells GROUP BY ALL)
QUALIFY part = 'pair' OR rank <= 200
"""

"""DuckDB reference SQL for selected corpus queries, run on views named after the input tables."""

# Expected label-independent columns of ``quality_verdicts``.
QUALITY_COUNTS_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT doc_id, place, list(word) OVER ahead AS content FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY len(content) = 8
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT inside) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS inside FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc_id)
"""

# Expected count columns of ``secret_spans``.
SECRET_COUNTS_SQL = r"""
WITH matches AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '(?i)(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*'
            || '["'']?([A-Za-z0-9+/_.=-]+)', 2) AS assigned,
        regexp_extract_all(body, 'AKIA[A-Z0-9]+') AS access_keys,
        regexp_extract_all(body, '[0-9a-f]+') AS hex_runs
    FROM documents
)
SELECT doc_id,
    len([found FOR found IN assigned IF length(found) >= 6]) AS n_assign,
    len([found FOR found IN access_keys IF length(found) >= 20]) AS n_access,
    len([found FOR found IN hex_runs IF length(found) >= 24]) AS n_hex
FROM matches
"""

# Expected columns of ``archived_pages``, excluding the digest.
PAGE_REVISITS_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes,
    IF(page_id = first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
"""

# Full expected output of ``phrase_collocations``.
PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
), counts AS (
    SELECT lang, words[first:first + size - 1] AS gram, count(*) AS f
    FROM (
        SELECT *, unnest(range(1, len(words) - size + 2)) AS first
        FROM (SELECT *, unnest(range(1, 6)) AS size FROM pieces)
    )
    GROUP BY ALL HAVING f >= 100
), within AS (
    SELECT lang, gram[first:last] AS gram, f
    FROM (
        SELECT *, unnest(range(first + 1, len(gram) + 1)) AS last
        FROM (SELECT *, unnest(range(1, len(gram))) AS first FROM counts)
    )
    WHERE last - first + 1 < len(gram)
), cuts AS (
    SELECT lang, gram, f AS a, unnest(range(1, len(gram))) AS cut
    FROM counts ANTI JOIN within USING (lang, gram, f)
), weakest AS (
    SELECT c.lang, array_to_string(c.gram, ' ') AS phrase, a, head.f AS l, tail.f AS r, n,
        (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts AS c
    JOIN counts AS head ON head.lang = c.lang AND head.gram = c.gram[:cut]
    JOIN counts AS tail ON tail.lang = c.lang AND tail.gram = c.gram[cut + 1:]
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) AS totals
        ON totals.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.gram ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest QUALIFY rank <= 2000
"""

# Full expected output of ``source_divergence``.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
), uses AS (
    SELECT doc, lang, source,
        unnest(regexp_extract_all(body, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term, count(*) AS in_lang FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), members AS (SELECT DISTINCT lang, source FROM docs), shares AS (
    SELECT lang, source, term, coalesce(used, 0) AS own,
        1 + 1000000000::HUGEINT * (own + 5) // sum(own + 5) OVER same AS p,
        1 + 1000000000::HUGEINT * (in_lang + 5) // sum(in_lang + 5) OVER same AS q
    FROM members JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS used FROM uses GROUP BY ALL)
        USING (lang, source, term)
    WINDOW same AS (PARTITION BY lang, source)
), findings AS (
    SELECT m.lang, m.source, 'pair' AS part, o.source AS item,
        coalesce(sum(abs(mine.p - theirs.p)), 0) AS value
    FROM members AS m JOIN members AS o ON o.lang = m.lang AND o.source != m.source
    LEFT JOIN shares AS mine ON mine.lang = m.lang AND mine.source = m.source
    LEFT JOIN shares AS theirs
        ON theirs.lang = o.lang AND theirs.source = o.source AND theirs.term = mine.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE own > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM findings QUALIFY part = 'pair' OR rank <= 50
"""

"""DuckDB SQL equivalents of selected ``queries``. Each expects views named after the input tables."""

_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORDS = rf"regexp_extract_all(translate(coalesce(text, ''), {_LOWER}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_NUMBERED_DOCUMENTS = f"docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_WORDS} AS w FROM documents)"

URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), urls AS MATERIALIZED (
    SELECT row_number() OVER () AS page, page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''), {_LOWER}) AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path,
       arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
       coalesce(arg_max(verdict, length(rule_host || rule_path)), 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY page, page_id, host, path
"""

BACKOFF_SCORES_SQL = f"""
WITH {_NUMBERED_DOCUMENTS}, words AS (
    SELECT doc, unnest(w) AS one, generate_subscripts(w, 1) AS place FROM docs
), ngrams AS (
    SELECT *, lag(one) OVER along || ' ' || one AS two, lag(one, 2) OVER along || ' ' || two AS three
    FROM words WINDOW along AS (PARTITION BY doc ORDER BY place)
), seen_elsewhere AS (
    SELECT doc, place,
           greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc), 1) AS n0,
           count(one) OVER (PARTITION BY one) - count(one) OVER (PARTITION BY one, doc) AS n1,
           count(two) OVER (PARTITION BY two) - count(two) OVER (PARTITION BY two, doc) AS n2,
           count(three) OVER (PARTITION BY three) - count(three) OVER (PARTITION BY three, doc) AS n3
    FROM ngrams
), scores AS (
    SELECT doc, [n1, n2, n3][least(place, 3)] = 0 AS backed_off,
           CASE WHEN n3 > 0 THEN n3 / lag(n2) OVER along
                WHEN n2 > 0 THEN pow(0.4, least(place, 3) - 2) * n2 / lag(n1) OVER along
                ELSE pow(0.4, least(place, 3) - 1) * if(n1 > 0, n1, 0.4) / n0 END AS score
    FROM seen_elsewhere WINDOW along AS (PARTITION BY doc ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (backed_off) AS n_backed_off,
       coalesce(sum(log10(score)), 0) AS log10_score, pow(10, -avg(log10(score))) AS perplexity
FROM docs LEFT JOIN scores USING (doc)
GROUP BY doc, doc_id
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH {_NUMBERED_DOCUMENTS}, items AS (
    SELECT item_id::VARCHAR AS item, {_WORDS} AS w, least(len(w), 10) AS n FROM benchmark
), windows AS (
    SELECT item, n, unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS passage
    FROM items WHERE n > 0
), passages AS (
    SELECT doc, n, unnest(range(1, len(w) - n + 2)) AS place,
           unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS passage
    FROM docs JOIN (SELECT DISTINCT n FROM windows) ON n <= len(w)
), hits AS (
    SELECT doc, item, unnest(range(place, place + n)) AS word FROM passages JOIN windows USING (n, passage)
), totals AS (
    SELECT doc, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, totals.doc IS NOT NULL AS contaminated
FROM docs LEFT JOIN totals ON docs.doc = totals.doc
"""

SOURCE_DIVERGENCE_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), {_LOWER}), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), uses AS MATERIALIZED (
    SELECT doc, lang, source, unnest(terms) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS n_in_lang FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, n_in_lang, count(doc) AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
), shares AS MATERIALIZED (
    SELECT lang, source, term, n,
           1 + 1000000000 * (n + 5)::HUGEINT // sum(n + 5) OVER of_source AS p,
           1 + 1000000000 * (n_in_lang + 5)::HUGEINT // sum(n_in_lang + 5) OVER of_source AS q
    FROM counts WINDOW of_source AS (PARTITION BY lang, source)
), distances AS (
    SELECT lang, one.source, other.source AS item, sum(abs(one.p - other.p)) AS distance
    FROM shares AS one JOIN shares AS other USING (lang, term) GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(distance, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item) WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""

TRAINING_TRIPLES_SQL = """
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, label, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v
    FROM embeddings
    WHERE vec_id IS NOT NULL AND label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS MATERIALIZED (
    SELECT a.row_no, a.vec_id AS anchor_id, b.vec_id AS id, a.label = b.label AS is_alike,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(a.v, b.v)]), 0)::BIGINT AS score
    FROM vectors AS a JOIN vectors AS b ON a.vec_id % 100 = 0
), positives AS (
    SELECT row_no, id AS positive_id, score AS positive_score,
           row_number() OVER (PARTITION BY row_no ORDER BY score DESC, id) AS place
    FROM scores WHERE is_alike AND id <> anchor_id QUALIFY place <= 5
)
SELECT anchor_id, positive_id,
       row_number() OVER (PARTITION BY row_no, place ORDER BY score DESC, id)::INTEGER AS rank,
       id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scores USING (row_no)
WHERE NOT is_alike AND 100 * score BETWEEN 80 * positive_score AND 100 * positive_score
QUALIFY rank <= 5
"""

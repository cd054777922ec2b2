"""DuckDB SQL over the ``documents`` table, for jobs whose results do not depend on a hash, tokenizer or model."""

QUALITY_VERDICTS = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward
        || ' ' || lead(word, 3) OVER onward || ' ' || lead(word, 4) OVER onward AS phrase
    FROM placed WINDOW onward AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place) AS places
    FROM (SELECT row_no, unnest(range(place, place + 5)) AS place FROM repeated) GROUP BY row_no
), measured AS MATERIALIZED (
    SELECT source, doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(places, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        base_failed OR n_symbols > 0.1::DOUBLE * n_words OR n_dup_lines > 0.3::DOUBLE * n_lines
            OR word_chars NOT BETWEEN 2 * n_words AND 12 * n_words AS any_failed
    FROM split LEFT JOIN covered USING (row_no)
), hosts AS (
    SELECT source, count(*) AS host_docs, count(*) FILTER (any_failed) AS host_failures,
        host_failures / host_docs AS rate
    FROM measured WHERE source IS NOT NULL GROUP BY source
), moments AS (
    SELECT avg(rate) AS mean, var_pop(rate) AS spread, avg(1 / host_docs) AS chance,
        if(spread > 0 AND chance < 1, (spread / (mean * (1 - mean)) - chance) / (1 - chance), 0) AS correlation
    FROM hosts
), prior AS (
    SELECT round(if(correlation > 0, least(greatest(1 / correlation - 1, 2), 1000), 1000), 4) AS strength,
        round(mean, 9) * strength AS failures
    FROM moments
)
SELECT measured.* EXCLUDE (source), host_docs, host_failures,
    (host_failures + prior.failures) / (host_docs + prior.strength) AS host_rate,
    NOT base_failed AND coalesce(host_rate <= 0.5, true) AS kept
FROM measured LEFT JOIN (SELECT *, (SELECT prior FROM prior) AS prior FROM hosts) USING (source)
"""

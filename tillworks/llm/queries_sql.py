"""DuckDB reference queries for the tests, covering the corpus job columns that can be expressed in SQL."""

CHAT_DIGESTS_SQL = r"""
WITH joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(concat(role, chr(10), text, chr(10)), '' ORDER BY turn) AS turns,
           coalesce(string_agg(text, '' ORDER BY turn) FILTER (role = 'assistant'), '') AS learned
    FROM conversations GROUP BY conv_id)
SELECT conv_id, n_turns, sha256(turns) AS turns_sha256, length(learned) AS loss_chars, sha256(learned) AS loss_sha256
FROM joined"""

TEXT_SIGNALS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
           unnest([words[start:start + 4] FOR start IN range(1, len(words) - 3)]) AS five
    FROM texts),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - list_unique(lines) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)"""

SECRET_COUNTS_SQL = r"""
SELECT doc_id,
       len([value FOR value IN regexp_extract_all(
           coalesce(text, ''),
           '(?i)(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)', 2)
           IF length(value) >= 6]) AS n_assign,
       len([run FOR run IN regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]+') IF length(run) >= 20]) AS n_access,
       len([run FOR run IN regexp_extract_all(coalesce(text, ''), '[0-9a-f]+') IF length(run) >= 24]) AS n_hex
FROM documents"""

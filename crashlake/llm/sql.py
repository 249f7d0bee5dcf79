"""DuckDB statements that say independently what some corpus queries return. The tests compare the two."""

from __future__ import annotations

from crashlake.llm.quality import RULES, STANDARD

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT} AS lowered FROM documents)
WINDOW copies AS (PARTITION BY lowered)
"""

QUALITY_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS words,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS visible,
           list_filter(string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, {_WORD})) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS passage
    FROM placed
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(passage) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) AS steps (step) GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(visible) AS word_chars,
           len(regexp_extract_all(visible, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           length(regexp_replace(visible, '[^\pL\pM]', '', 'g')) AS n_letters,
           len(regexp_extract_all(visible, '\p{{Lu}}')) AS n_capitals,
           len(regexp_extract_all(visible, '[\p{{Cc}}\x{{FFFD}}]')) AS n_broken,
           len(list_filter(lines, lambda line: regexp_matches(line, '^[ \t]*[-*•] '))) AS n_bullet_lines,
           len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[ \t\r]*$'))) AS n_ellipsis_lines
    FROM texts LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       failures & {STANDARD.mask} = 0 AS kept, failures, {STANDARD.version} AS policy_version
FROM (
    SELECT *, {" + ".join(f"if({fails}, {1 << bit}, 0)" for bit, fails in enumerate(RULES.values()))} AS failures
    FROM measured
)
"""

UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out,
           unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT}, {_WORD}), '')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""

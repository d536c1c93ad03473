"""DuckDB reference queries for the parts of the corpus query results that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

# DuckDB has no crc32(text), so it must be registered on the connection. The empty string is the end-of-text token.
WORD_BASELINE_SQL = rf"""
    WITH tokens AS (
        SELECT doc_id, crc32(doc_id::TEXT) % 10 = 0 AS held_out,
               unnest(list_append(regexp_extract_all(
                   translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+'), ''))
                   AS word
        FROM documents),
    counts AS (SELECT word, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY word),
    totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
           fsum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
    FROM tokens LEFT JOIN counts USING (word), totals
    GROUP BY ALL"""

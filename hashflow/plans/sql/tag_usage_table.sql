-- The corpus usage table: '#tag' and count, most common first, ties first seen first.
WITH o AS (
  SELECT CASE WHEN regexp_full_match(id, '[0-9]+') THEN try_cast(id AS BIGINT) END AS n,
         unnest(hashtags) AS tag, unnest(generate_series(0, len(hashtags) - 1)) AS pos
  FROM posts WHERE len(hashtags) > 0),
c AS (SELECT tag, count(*) AS cnt, min((coalesce(n, 9223372036854775807), n IS NULL, pos)) AS first FROM o GROUP BY tag)
SELECT '#' || tag AS label, cnt AS count, CAST(row_number() OVER (ORDER BY cnt DESC, first) AS INTEGER) AS rank FROM c

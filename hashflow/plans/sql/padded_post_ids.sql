-- Digit-only post ids, their number, and the number padded to at least six digits.
SELECT DISTINCT id, CAST(id AS BIGINT) AS seq, printf('%06d', CAST(id AS BIGINT)) AS formatted
FROM posts WHERE regexp_full_match(id, '[0-9]+')

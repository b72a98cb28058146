-- Creation times read as zone-less ISO-8601 (UTC) and labelled two ways.
WITH t AS (
  SELECT DISTINCT id, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                           THEN try_cast(replace(created_at, 'T', ' ') AS TIMESTAMP) END AS created_ts
  FROM posts)
SELECT id, created_ts, strftime(created_ts, '%Y-%m-%dT%H:%M:%S.%f') AS iso,
       strftime(created_ts, '%Y-%m-%d %H:%M:%S') AS display
FROM t

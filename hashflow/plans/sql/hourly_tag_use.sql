-- Tag occurrences per hour of post creation.
WITH p AS (
  SELECT DISTINCT id, hashtags,
         CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN try_cast(replace(created_at, 'T', ' ') AS TIMESTAMP) END AS ts
  FROM posts),
o AS (SELECT date_trunc('hour', ts) AS hour, unnest(hashtags) AS hashtag FROM p WHERE ts IS NOT NULL)
SELECT hour, hashtag, count(*) AS count FROM o WHERE hashtag IS NOT NULL GROUP BY 1, 2

-- Each corpus post and rule it breaks, including ids stored more than once.
WITH pool AS (SELECT list(tag) AS tags FROM tag_pool),
p AS (SELECT posts.*, count(*) OVER (PARTITION BY id) AS copies, pool.tags AS pool_tags FROM posts, pool),
checks AS (
  SELECT id, [
    CASE WHEN NOT coalesce(regexp_full_match(id, '[0-9]{6,}'), false) THEN 'id' END,
    CASE WHEN coalesce(len(hashtags), 0) = 0 THEN 'tags_missing' END,
    CASE WHEN len(hashtags) > 4 THEN 'tags_count' END,
    CASE WHEN len(list_distinct(hashtags)) + CASE WHEN list_contains(list_transform(hashtags, lambda t: t IS NULL), true) THEN 1 ELSE 0 END
              < len(hashtags) THEN 'tags_repeat' END,
    CASE WHEN len(list_filter(hashtags, lambda t: t IS NULL OR NOT list_contains(pool_tags, t))) > 0 THEN 'tags_pool' END,
    CASE WHEN likes IS NULL OR likes NOT BETWEEN 0 AND 500 THEN 'likes' END,
    CASE WHEN retweets IS NULL OR retweets NOT BETWEEN 0 AND 100 THEN 'retweets' END,
    CASE WHEN NOT (coalesce(regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?'), false)
                   AND try_cast(replace(created_at, 'T', ' ') AS TIMESTAMP) IS NOT NULL) THEN 'created_at' END,
    CASE WHEN coalesce(length(text), 0) = 0 THEN 'text' END,
    CASE WHEN coalesce(length(username), 0) = 0 THEN 'username' END,
    CASE WHEN copies > 1 THEN 'repeated' END
  ] AS rules
  FROM p)
SELECT DISTINCT id, rule FROM (SELECT id, unnest(rules) AS rule FROM checks) WHERE rule IS NOT NULL

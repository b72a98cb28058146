-- Tag labels of each post and the text a generator writes: first sentence, space, labels.
WITH p AS (
  SELECT DISTINCT id, text,
         array_to_string(list_transform(list_filter(hashtags, lambda t: t IS NOT NULL), lambda t: '#' || t), ' ') AS labels
  FROM posts)
SELECT id, coalesce(labels, '') AS labels,
       CASE WHEN strpos(text, '.') > 0 THEN left(text, strpos(text, '.')) ELSE text END
         || ' ' || coalesce(labels, '') AS composed
FROM p

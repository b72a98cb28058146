-- Posts whose text does not end with their tags written as '#tag'.
WITH p AS (
  SELECT DISTINCT id, text, hashtags,
         array_to_string(list_transform(list_filter(hashtags, lambda t: t IS NOT NULL), lambda t: '#' || t), ' ') AS expected,
         len(list_filter(hashtags, lambda t: t IS NOT NULL)) AS n
  FROM posts)
SELECT id,
       list_transform(list_filter(regexp_split_to_array(text, '\s+'), lambda w: starts_with(w, '#')), lambda w: substr(w, 2)) AS text_tags,
       hashtags
FROM p
WHERE coalesce(n, 0) > 0 AND NOT coalesce(ends_with(text, ' ' || expected), false)

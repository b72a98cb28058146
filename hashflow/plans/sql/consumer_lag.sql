-- Every consumer group on every topic partition: last commit, partition end and lag.
WITH ends AS (SELECT "partition", max("offset") + 1 AS end_offset FROM post_messages GROUP BY 1),
last AS (
  SELECT group_id, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset,
         max(committed_at) AS committed_at
  FROM group_offsets GROUP BY 1, 2),
groups AS (SELECT DISTINCT group_id FROM group_offsets)
SELECT g.group_id, e."partition", l.committed_offset, timezone('UTC', l.committed_at) AS committed_at,
       e.end_offset, e.end_offset - l.committed_offset AS lag
FROM groups g CROSS JOIN ends e
LEFT JOIN last l ON l.group_id = g.group_id AND l."partition" = e."partition"

-- Per partition: positions, archived rows, offset range, gaps, time range, late records.
WITH pos AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM post_messages),
prior AS (
  SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM pos),
archived AS (SELECT "partition", count(*) AS n FROM post_messages GROUP BY 1)
SELECT p."partition", count(*) AS records, any_value(a.n) AS "rows", min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS gaps,
       timezone('UTC', min("timestamp")) AS first_ts, timezone('UTC', max("timestamp")) AS last_ts,
       count(*) FILTER (WHERE before > "timestamp") AS late
FROM prior p JOIN archived a USING ("partition")
GROUP BY p."partition"

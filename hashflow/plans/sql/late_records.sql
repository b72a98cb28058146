-- Records older than some record at a smaller offset of the same partition.
WITH pos AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM post_messages),
prior AS (
  SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM pos)
SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       epoch_us(before) - epoch_us("timestamp") AS behind_us
FROM prior WHERE before > "timestamp"

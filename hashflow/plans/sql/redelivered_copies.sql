-- One row per topic position with the number of archived copies.
SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", topic, value, count(*) AS copies
FROM post_messages GROUP BY "partition", "offset", "timestamp", topic, value

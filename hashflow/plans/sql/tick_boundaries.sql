-- Each topic position with its 5-second tick and the strictly later next tick.
SELECT DISTINCT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 5000000) AS tick_start,
       make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 5000000 + 5000000) AS next_tick
FROM post_messages

-- Messages stamped earlier than some message before them.
WITH w AS (
  SELECT msg_partition, msg_offset, msg_timestamp,
    max(msg_timestamp) OVER (PARTITION BY msg_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM training_messages)
SELECT msg_partition, msg_offset, msg_timestamp, prior_max,
  CAST((epoch_us(prior_max) - epoch_us(msg_timestamp)) // 1000000 AS BIGINT) AS lag_seconds
FROM w WHERE msg_timestamp < prior_max

-- Per log partition: count, offset range, missing offsets and time range.
SELECT msg_partition, count(*) AS messages, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
  max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets, min(msg_timestamp) AS first_time, max(msg_timestamp) AS last_time
FROM training_messages GROUP BY msg_partition

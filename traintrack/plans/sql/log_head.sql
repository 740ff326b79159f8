-- The first three messages of the log.
SELECT msg_offset, msg_timestamp, value FROM training_messages ORDER BY msg_offset LIMIT 3

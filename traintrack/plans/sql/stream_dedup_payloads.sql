-- Each distinct payload once, as its lowest-offset message.
WITH f AS (SELECT value, min(msg_offset) AS msg_offset FROM training_messages WHERE value IS NOT NULL GROUP BY value)
SELECT m.msg_offset, m.msg_timestamp, m.value FROM f JOIN training_messages m USING (msg_offset)

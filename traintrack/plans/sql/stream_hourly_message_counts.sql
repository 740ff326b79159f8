-- Messages and decodable messages per hour.
SELECT date_trunc('hour', msg_timestamp) AS window_start, date_trunc('hour', msg_timestamp) + INTERVAL 1 HOUR AS window_end,
  count(*) AS messages, count(*) FILTER (WHERE coalesce(json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false)) AS decodable
FROM training_messages GROUP BY ALL

SELECT event_date, count(DISTINCT user_id) AS unique_users
FROM timed
WHERE ingestion_timestamp <= ts + INTERVAL 24 HOURS
GROUP BY event_date

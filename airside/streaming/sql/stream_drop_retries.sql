SELECT * FROM (SELECT DISTINCT * FROM messages)
QUALIFY payload IS NULL OR (
    lag(publish_time) OVER (PARTITION BY payload ORDER BY publish_time, message_id) >= publish_time - INTERVAL 10 MINUTES
) IS NOT TRUE

SELECT DISTINCT * FROM messages WHERE publish_time >= '2025-03-08'

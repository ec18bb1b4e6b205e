WITH member AS (
    SELECT message_id, publish_time, entry.key AS key_name, lower(arg_max(entry.type, entry.id)) AS kind
    FROM ({{decoded_messages}}), json_each(CASE WHEN is_object THEN payload END) entry
    GROUP BY ALL
)
SELECT key_name,
       CASE WHEN kind = 'varchar' THEN 'string' WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE kind END
           AS value_type,
       count(*) AS messages, min(publish_time) AS first_seen, max(publish_time) AS last_seen
FROM member GROUP BY ALL

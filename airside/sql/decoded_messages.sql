-- Each message once, with the text of its top-level members; null unless the payload is a JSON object.
WITH message AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_object
    FROM messages
), member AS (
    SELECT message_id, entry.key, arg_max_null(entry.value ->> '$', entry.id) AS text
    FROM message, json_each(CASE WHEN is_object THEN payload END) entry
    GROUP BY ALL
)
SELECT message.*, CASE WHEN is_object THEN coalesce(members, MAP {}) END AS members
FROM message
LEFT JOIN (SELECT message_id, map_from_entries(list((key, text))) AS members FROM member GROUP BY ALL) USING (message_id)

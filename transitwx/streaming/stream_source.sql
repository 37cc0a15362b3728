-- Every message of the topic with key and value as text.
SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset" FROM raw_messages

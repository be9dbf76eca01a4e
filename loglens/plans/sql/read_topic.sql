-- Every stored message exactly once, envelope unchanged.
SELECT "key", "value", topic, "partition", "offset", "timestamp", "timestampType" FROM wire_messages

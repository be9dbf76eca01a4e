-- Every message written exactly once across a stop and restart.
SELECT topic, "partition", "offset", count(*) AS copies FROM wire_messages GROUP BY topic, "partition", "offset"

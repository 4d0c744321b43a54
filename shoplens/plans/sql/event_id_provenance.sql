-- Creation time, node and sequence of each distinct raw event id.
SELECT event_id,
       CASE WHEN event_id >= 0 THEN make_timestamptz(((event_id >> 22) + 1700000000000) * 1000) END AS id_time,
       CASE WHEN event_id >= 0 THEN CAST((event_id >> 12) & 1023 AS INTEGER) END AS node,
       CASE WHEN event_id >= 0 THEN CAST(event_id & 4095 AS INTEGER) END AS seq
FROM (SELECT DISTINCT event_id FROM user_events)

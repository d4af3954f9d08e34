-- The history of trips after the last drop.
WITH ranked AS (SELECT * FROM {{ride/loaded_trips}} WHERE loaded)
SELECT * EXCLUDE (drop_no, id, recency, loaded, run, frozen) FROM {{ride/snapshotted}}

-- Feed rows loaded in the 48 hours before 2025-06-08 12:00 UTC.
SELECT * FROM ticket_feed
WHERE _loaded_at >= TIMESTAMPTZ '2025-06-06 12:00:00+00' AND _loaded_at < TIMESTAMPTZ '2025-06-08 12:00:00+00'

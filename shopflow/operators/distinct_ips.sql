-- Distinct non-null IP text of events.
SELECT DISTINCT ip FROM raw_events WHERE ip IS NOT NULL

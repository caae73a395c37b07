-- Events per event type, exactly as stored.
SELECT collection, count(*)::BIGINT AS event_count FROM raw_events GROUP BY collection

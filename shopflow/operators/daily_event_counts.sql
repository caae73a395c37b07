-- Events and distinct devices per UTC day and event type.
SELECT CAST(make_timestamp(time_stamp * 1000000) AS DATE) AS event_date, collection,
       count(*)::BIGINT AS events, count(DISTINCT device_id)::BIGINT AS devices
FROM raw_events GROUP BY ALL

-- Routing of every notified object by its name.
SELECT bucket, name, action,
  CASE WHEN action = 'load' THEN CASE WHEN starts_with(name, 'raw_events/events') THEN 'raw_events'
       WHEN starts_with(name, 'ip_location/ip_location') THEN 'ip_location' ELSE 'product_payloads' END END AS target_table,
  CASE WHEN action = 'load' THEN CASE WHEN starts_with(name, 'ip_location/ip_location') THEN 'csv' ELSE 'jsonl' END END AS format,
  CASE WHEN action = 'load' THEN CASE WHEN starts_with(name, 'ip_location/ip_location') THEN 'replace' ELSE 'append' END END AS mode
FROM (
  SELECT bucket, name,
    CASE WHEN contains(name, 'test_') OR contains(name, '.txt') OR contains(name, 'known_errors') THEN 'skip'
         WHEN starts_with(name, 'raw_events/events') OR starts_with(name, 'ip_location/ip_location')
              OR starts_with(name, 'product_react_data/') THEN 'load'
         ELSE 'no_route' END AS action
  FROM landing_files
)

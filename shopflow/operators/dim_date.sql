-- The calendar from 2020-04-01 for 365 days; Sunday-based weeks, Sunday = 1.
WITH d AS (SELECT CAST(DATE '2020-04-01' + INTERVAL (i) DAY AS DATE) AS full_date FROM range(365) t(i))
SELECT CAST(strftime(full_date, '%Y%m%d') AS BIGINT) AS date_key, full_date,
  year(full_date)::BIGINT AS year, quarter(full_date)::BIGINT AS quarter, month(full_date)::BIGINT AS month,
  strftime(full_date, '%B') AS month_name, CAST(strftime(full_date, '%U') AS BIGINT) AS week_of_year,
  day(full_date)::BIGINT AS day_of_month, (dayofweek(full_date) + 1)::BIGINT AS day_of_week,
  strftime(full_date, '%A') AS day_name, dayofweek(full_date) IN (0, 6) AS is_weekend
FROM d

-- Hourly player slots of the 24 hours up to 2025-01-12 20:30 (both ends) with raw files and no loaded rows.
WITH candidates AS (
  SELECT CAST(h AS DATE) AS slot_date, CAST(hour(h) AS INTEGER) AS slot_hour
  FROM (SELECT unnest(range(TIMESTAMP '2025-01-11 20:00:00', TIMESTAMP '2025-01-12 21:00:00', INTERVAL 1 HOUR)) AS h)),
files AS (
  SELECT try_cast(regexp_extract(file_path, '^steam/players/(\d{4}-\d{2}-\d{2})/(\d{2})/[^/]+$', 1) AS DATE) AS slot_date,
         CAST(regexp_extract(file_path, '^steam/players/(\d{4}-\d{2}-\d{2})/(\d{2})/[^/]+$', 2) AS INTEGER) AS slot_hour
  FROM raw_landings WHERE regexp_matches(file_path, '^steam/players/(\d{4}-\d{2}-\d{2})/(\d{2})/[^/]+$')),
done AS (SELECT DISTINCT CAST(collected_at AS DATE) AS slot_date, CAST(hour(collected_at) AS INTEGER) AS slot_hour
         FROM player_counts WHERE collected_at IS NOT NULL)
SELECT c.slot_date, c.slot_hour, count(*) AS file_count
FROM candidates c JOIN files f ON f.slot_date = c.slot_date AND f.slot_hour = c.slot_hour
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.slot_date = c.slot_date AND d.slot_hour = c.slot_hour)
GROUP BY c.slot_date, c.slot_hour

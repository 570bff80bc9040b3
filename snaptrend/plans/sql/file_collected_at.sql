-- Each raw file in a slot folder: the stamp in its name, else the slot's newest modification time
-- in Seoul time, else the slot start.
WITH f AS (
  SELECT file_path, modified_at,
         regexp_extract(file_path, '^([^/]+)/([^/]+)/(\d{4}-\d{2}-\d{2})/(?:(\d{2})/)?([^/]+)$', 2) AS kind,
         try_cast(regexp_extract(file_path, '^([^/]+)/([^/]+)/(\d{4}-\d{2}-\d{2})/(?:(\d{2})/)?([^/]+)$', 3) AS DATE) AS slot_date,
         nullif(regexp_extract(file_path, '^([^/]+)/([^/]+)/(\d{4}-\d{2}-\d{2})/(?:(\d{2})/)?([^/]+)$', 4), '') AS hh,
         regexp_extract(file_path, '^(.*)/[^/]+$', 1) AS slot_folder,
         regexp_extract(file_path, '([^/]+)$', 1) AS file_name
  FROM raw_landings
  WHERE regexp_matches(file_path, '^([^/]+)/([^/]+)/(\d{4}-\d{2}-\d{2})/(?:(\d{2})/)?([^/]+)$')),
v AS (
  SELECT *, CAST(hh AS INTEGER) AS slot_hour,
         try_strptime(regexp_extract(file_name, '\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2}', 0), '%Y-%m-%d_%H-%M-%S') AS stamp
  FROM f
  WHERE slot_date IS NOT NULL
    AND CASE WHEN kind IN ('players', 'streams', 'top_categories', 'videos') THEN hh IS NOT NULL AND CAST(hh AS INTEGER) < 24
             ELSE hh IS NULL END),
newest AS (SELECT slot_folder, max(modified_at) AS m FROM v GROUP BY slot_folder)
SELECT v.file_path, v.slot_date, v.slot_hour, v.stamp,
       coalesce(v.stamp, n.m + INTERVAL 9 HOUR, v.slot_date + to_hours(coalesce(v.slot_hour, 0))) AS collected_at
FROM v LEFT JOIN newest n ON n.slot_folder = v.slot_folder

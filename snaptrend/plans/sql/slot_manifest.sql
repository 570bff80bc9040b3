-- Raw slot folders with file counts and newest modification time in UTC and Seoul time.
WITH f AS (
  SELECT file_path, modified_at,
         regexp_extract(file_path, '^([^/]+)/([^/]+)/(\d{4}-\d{2}-\d{2})/(?:(\d{2})/)?([^/]+)$', 1) AS source,
         regexp_extract(file_path, '^([^/]+)/([^/]+)/(\d{4}-\d{2}-\d{2})/(?:(\d{2})/)?([^/]+)$', 2) AS kind,
         try_cast(regexp_extract(file_path, '^([^/]+)/([^/]+)/(\d{4}-\d{2}-\d{2})/(?:(\d{2})/)?([^/]+)$', 3) AS DATE) AS slot_date,
         nullif(regexp_extract(file_path, '^([^/]+)/([^/]+)/(\d{4}-\d{2}-\d{2})/(?:(\d{2})/)?([^/]+)$', 4), '') AS hh,
         regexp_extract(file_path, '([^/]+)$', 1) AS file_name
  FROM raw_landings
  WHERE regexp_matches(file_path, '^([^/]+)/([^/]+)/(\d{4}-\d{2}-\d{2})/(?:(\d{2})/)?([^/]+)$')),
v AS (
  SELECT *, CAST(hh AS INTEGER) AS slot_hour FROM f
  WHERE slot_date IS NOT NULL
    AND CASE WHEN kind IN ('players', 'streams', 'top_categories', 'videos') THEN hh IS NOT NULL AND CAST(hh AS INTEGER) < 24
             ELSE hh IS NULL END)
SELECT source, kind, slot_date, slot_hour, count(*) AS file_count,
       count(*) FILTER (WHERE file_name LIKE '%.json') AS json_file_count,
       max(modified_at) AS newest_modified_at, max(modified_at) + INTERVAL 9 HOUR AS newest_modified_seoul
FROM v GROUP BY source, kind, slot_date, slot_hour

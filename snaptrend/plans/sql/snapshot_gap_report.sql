-- Missing and extra polls, repeated and unstamped rows per loaded table and day.
WITH loaded AS (
  SELECT 'player_counts' AS table_name, 6 AS expected_polls, collected_at, ingested_at, hash(t) AS whole FROM player_counts t
  UNION ALL
  SELECT 'review_metas' AS table_name, 1 AS expected_polls, collected_at, ingested_at, hash(t) AS whole FROM review_metas t
  UNION ALL
  SELECT 'live_streams' AS table_name, 6 AS expected_polls, collected_at, ingested_at, hash(t) AS whole FROM live_streams t
  UNION ALL
  SELECT 'top_categories' AS table_name, 6 AS expected_polls, collected_at, ingested_at, hash(t) AS whole FROM top_categories t
  UNION ALL
  SELECT 'video_stats' AS table_name, 6 AS expected_polls, collected_at, ingested_at, hash(t) AS whole FROM video_stats t
  UNION ALL
  SELECT 'discounts' AS table_name, 1 AS expected_polls, collected_at, ingested_at, hash(t) AS whole FROM discounts t
),
spans AS (SELECT table_name, expected_polls, min(collected_at)::DATE AS d0, max(collected_at)::DATE AS d1 FROM loaded GROUP BY ALL),
days AS (SELECT table_name, expected_polls, unnest(generate_series(d0, d1, INTERVAL 1 DAY))::DATE AS day FROM spans),
seen AS (
  SELECT table_name, collected_at::DATE AS day, count(*) AS row_count, count(*) - count(DISTINCT whole) AS repeated_rows,
         count(*) - count(ingested_at) AS unstamped_rows, count(DISTINCT hour(collected_at)) AS polls,
         count(DISTINCT hour(collected_at)) FILTER (hour(collected_at) % (24 // expected_polls) = 0) AS met
  FROM loaded GROUP BY table_name, expected_polls, day)
SELECT table_name, day, expected_polls, expected_polls - coalesce(met, 0) AS missing_polls, coalesce(polls - met, 0) AS extra_polls,
       coalesce(row_count, 0) AS row_count, coalesce(repeated_rows, 0) AS repeated_rows, coalesce(unstamped_rows, 0) AS unstamped_rows
FROM days LEFT JOIN seen USING (table_name, day)

WITH polled AS (
  SELECT *, coalesce(collected_at - lag(collected_at) OVER (PARTITION BY id ORDER BY collected_at) >= INTERVAL 6 HOUR, false) AS apart
  FROM live_streams
), numbered AS (
  SELECT *, sum(apart::INT) OVER (PARTITION BY id ORDER BY collected_at RANGE UNBOUNDED PRECEDING) AS session FROM polled
)
SELECT id, min(collected_at) AS session_start, max(collected_at) AS session_end,
  first(user_name ORDER BY collected_at DESC, user_name ASC NULLS LAST) AS user_name, max(viewer_count) AS peak_viewers,
  count(DISTINCT date_trunc('hour', collected_at)) AS polls, count(DISTINCT nullif(game_id, '')) AS categories
FROM numbered GROUP BY id, session

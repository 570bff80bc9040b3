WITH rows AS (
  SELECT *, coalesce(game_id, '') AS category, date_trunc('hour', collected_at) AS poll, collected_at::DATE AS day FROM live_streams
), polls AS (
  SELECT category, day, poll, sum(viewers) AS viewers
  FROM (SELECT category, day, poll, id, coalesce(max(viewer_count), 0) AS viewers FROM rows GROUP BY ALL) GROUP BY ALL
), days AS (
  SELECT day, count(DISTINCT poll) AS n FROM rows GROUP BY day
), averages AS (
  SELECT category, day, sum(viewers) / any_value(n) AS average_viewers, max(viewers) AS peak_viewers
  FROM polls JOIN days USING (day) GROUP BY category, day
), latest AS (
  SELECT category, day, game_name FROM rows
  QUALIFY row_number() OVER (PARTITION BY category, day ORDER BY collected_at DESC, game_name NULLS LAST) = 1
)
SELECT a.category AS game_id, a.day, l.game_name, (SELECT count(DISTINCT id) FROM rows r WHERE r.category = a.category AND r.day = a.day) AS broadcasts,
  a.average_viewers, a.peak_viewers::BIGINT AS peak_viewers,
  a.average_viewers * 100 / nullif(sum(a.average_viewers) OVER (PARTITION BY a.day), 0) AS share_pct
FROM averages a JOIN latest l ON l.category = a.category AND l.day = a.day

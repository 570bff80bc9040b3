-- Views gained per channel and day, over each video's last state of the day.
WITH states AS (
  SELECT *, collected_at::DATE AS day FROM video_stats WHERE view_count IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id, collected_at::DATE
    ORDER BY collected_at DESC, view_count DESC, channel_id NULLS LAST, channel_title NULLS LAST) = 1),
gains AS (SELECT *, coalesce(view_count - lag(view_count) OVER (PARTITION BY video_id ORDER BY day), 0) AS gain FROM states),
channels AS (
  SELECT channel_id, day, first(channel_title ORDER BY collected_at DESC, channel_title NULLS LAST) AS channel_title,
         count(*) AS video_count, CAST(sum(view_count) AS BIGINT) AS total_views, CAST(sum(gain) AS BIGINT) AS views_gained
  FROM gains GROUP BY channel_id, day)
SELECT *, CASE WHEN total_views > views_gained AND views_gained > 0
  THEN ((20000 * views_gained + total_views - views_gained) // (2 * (total_views - views_gained))) / 100.0 ELSE 0.0 END AS growth_rate
FROM channels

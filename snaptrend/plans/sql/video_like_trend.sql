-- Each newest-snapshot video (whole-row repeats once) with current and previous likes, change text, growth, views.
WITH v AS (SELECT DISTINCT * FROM video_stats),
newest AS (SELECT max(collected_at) AS t FROM v),
previous AS (SELECT max(collected_at) AS t FROM v WHERE collected_at < (SELECT t FROM newest)),
pairs AS (
  SELECT c.*, p.like_count AS prev_count, c.like_count - p.like_count AS change
  FROM (SELECT * FROM v WHERE collected_at = (SELECT t FROM newest)) c
  LEFT JOIN (SELECT * FROM v WHERE collected_at = (SELECT t FROM previous)) p ON p.video_id = c.video_id)
SELECT video_id, title, channel_title, like_count AS current_like_count, prev_count AS previous_like_count,
       CASE WHEN change IS NULL THEN '+0' WHEN change >= 0 THEN '+' || format('{:,}', change)
            ELSE format('{:,}', change) END AS like_change_text,
       CASE WHEN change IS NULL OR change = 0 THEN 0.0 WHEN prev_count = 0 THEN NULL
            ELSE sign(change) * sign(prev_count) * ((20000 * abs(change) + abs(prev_count)) // (2 * abs(prev_count))) / 100.0
       END AS like_growth_pct,
       view_count AS current_view_count, collected_at AS current_collected_at
FROM pairs

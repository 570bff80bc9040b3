-- View-trend rows with views above zero and their change (0 without a previous count).
WITH t AS ({{video_view_trend}})
SELECT title, channel_title, current_view_count,
       CASE WHEN previous_view_count IS NULL THEN 0 ELSE current_view_count - previous_view_count END AS view_count_change,
       current_collected_at AS collected_at
FROM t WHERE current_view_count > 0

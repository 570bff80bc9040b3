-- The whole like trend, newest collection first, then most viewed.
WITH t AS ({{video_like_trend}})
SELECT CAST(row_number() OVER w AS INTEGER) AS position, *
FROM t
WINDOW w AS (ORDER BY current_collected_at DESC NULLS LAST, current_view_count DESC NULLS LAST,
             video_id ASC NULLS LAST, title ASC NULLS LAST, channel_title ASC NULLS LAST,
             current_like_count ASC NULLS LAST, previous_like_count ASC NULLS LAST, like_change_text ASC NULLS LAST,
             like_growth_pct ASC NULLS LAST)

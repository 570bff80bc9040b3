-- Summary rows at the summary's newest exact timestamp.
WITH s AS ({{stream_game_summary}})
SELECT game_name, total_viewers AS twitch_viewer_count, viewer_increase AS twitch_viewer_increase, collected_at
FROM s WHERE total_viewers > 0 AND collected_at = (SELECT max(collected_at) FROM s WHERE total_viewers > 0)

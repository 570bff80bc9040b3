-- Summary rows in the clock hour of the summary's newest timestamp.
WITH s AS ({{stream_game_summary}}),
h AS (SELECT date_trunc('hour', max(collected_at)) AS h0 FROM s WHERE total_viewers > 0)
SELECT game_name, total_viewers AS twitch_viewer_count, viewer_increase AS twitch_viewer_increase, collected_at
FROM s WHERE total_viewers > 0 AND collected_at >= (SELECT h0 FROM h) AND collected_at < (SELECT h0 FROM h) + INTERVAL 1 HOUR

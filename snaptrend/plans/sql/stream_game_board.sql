-- All summary rows by viewers, unknown change shown as 0, with its direction.
WITH s AS ({{stream_game_summary}}),
b AS (SELECT game_name, top_streamer, total_streams, total_viewers, coalesce(viewer_increase, 0) AS shown_change,
             is_mature_content, collected_at FROM s)
SELECT CAST(row_number() OVER w AS INTEGER) AS position, game_name, top_streamer, total_streams, total_viewers,
       shown_change, CASE WHEN shown_change > 0 THEN 'up' WHEN shown_change < 0 THEN 'down' ELSE 'flat' END AS direction,
       is_mature_content, collected_at
FROM b
WINDOW w AS (ORDER BY total_viewers DESC NULLS LAST, game_name ASC NULLS LAST, top_streamer ASC NULLS LAST,
             total_streams ASC NULLS LAST, shown_change ASC NULLS LAST,
             CASE WHEN shown_change > 0 THEN 'up' WHEN shown_change < 0 THEN 'down' ELSE 'flat' END ASC NULLS LAST,
             is_mature_content ASC NULLS LAST, collected_at ASC NULLS LAST)

-- One hundred summary rows, largest viewer increase first.
WITH s AS ({{stream_game_summary}})
SELECT CAST(row_number() OVER w AS INTEGER) AS position, game_name, top_streamer, total_streams, total_viewers,
       viewer_increase, is_mature_content, collected_at
FROM s
WINDOW w AS (ORDER BY viewer_increase DESC NULLS LAST, total_viewers DESC NULLS LAST, game_name ASC NULLS LAST,
             top_streamer ASC NULLS LAST, total_streams ASC NULLS LAST, is_mature_content ASC NULLS LAST,
             collected_at ASC NULLS LAST)
ORDER BY position LIMIT 100

-- The three platforms' top-ten lists in one shape.
WITH parts AS (
  SELECT 'steam' AS platform, game_name AS name, steam_player_count AS value, steam_player_increase AS change
  FROM ({{player_overview}})
  UNION ALL
  SELECT 'youtube', title, current_view_count, view_count_change FROM ({{video_overview}})
  UNION ALL
  SELECT 'twitch', game_name, twitch_viewer_count, twitch_viewer_increase FROM ({{stream_overview}})),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY platform
         ORDER BY value DESC NULLS LAST, name ASC NULLS LAST, change ASC NULLS LAST) AS INTEGER) AS position
  FROM parts)
SELECT platform, position, name, value, change,
       CASE WHEN change > 0 THEN 'up' WHEN change < 0 THEN 'down' ELSE 'flat' END AS direction
FROM ranked WHERE position <= 10

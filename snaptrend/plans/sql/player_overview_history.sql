-- The player overview of every snapshot as if it were the newest.
WITH snaps AS (SELECT DISTINCT collected_at AS t FROM player_counts WHERE collected_at IS NOT NULL),
cal AS (SELECT t, lag(t) OVER (ORDER BY t) AS prev_t FROM snaps)
SELECT n.app_name AS game_name, c.player_count AS steam_player_count,
       c.player_count - coalesce(p.player_count, 0) AS steam_player_increase, c.collected_at
FROM player_counts c
JOIN cal ON cal.t = c.collected_at
JOIN app_names n ON n.app_id = c.app_id AND n.app_name IS NOT NULL
LEFT JOIN player_counts p ON p.app_id = c.app_id AND p.collected_at = cal.prev_t

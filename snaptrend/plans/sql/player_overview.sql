-- Newest player count per named game and its increase over the previous snapshot (missing previous = 0).
WITH newest AS (SELECT max(collected_at) AS t FROM player_counts),
previous AS (SELECT max(collected_at) AS t FROM player_counts WHERE collected_at < (SELECT t FROM newest)),
cur AS (SELECT * FROM player_counts WHERE collected_at = (SELECT t FROM newest)),
pre AS (SELECT * FROM player_counts WHERE collected_at = (SELECT t FROM previous))
SELECT n.app_name AS game_name, c.player_count AS steam_player_count,
       c.player_count - coalesce(p.player_count, 0) AS steam_player_increase, c.collected_at
FROM cur c
JOIN app_names n ON n.app_id = c.app_id AND n.app_name IS NOT NULL
LEFT JOIN pre p ON p.app_id = c.app_id

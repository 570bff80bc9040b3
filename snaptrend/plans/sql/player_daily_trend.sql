WITH daily AS (
  SELECT app_id, collected_at::DATE AS day, avg(player_count) AS average_players, max(player_count) AS peak_players
  FROM (SELECT DISTINCT * FROM player_counts WHERE player_count IS NOT NULL) GROUP BY ALL
)
SELECT d.app_id, d.day, a.app_name AS game_name, d.average_players, d.peak_players,
  (SELECT min(collected_at) FROM player_counts c WHERE c.app_id = d.app_id AND c.collected_at::DATE = d.day AND c.player_count = d.peak_players) AS peak_at,
  d.average_players - b.average_players AS average_change,
  (SELECT avg(w.average_players) FROM daily w WHERE w.app_id = d.app_id AND w.day <= d.day AND w.day > d.day - 7) AS week_average
FROM daily d LEFT JOIN daily b ON b.app_id = d.app_id AND b.day = d.day - 1 LEFT JOIN app_names a ON a.app_id = d.app_id

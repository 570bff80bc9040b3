WITH RECURSIVE days AS (
  SELECT app_id, collected_at::DATE AS day, avg(player_count) AS players,
    row_number() OVER (PARTITION BY app_id ORDER BY collected_at::DATE) AS n
  FROM (SELECT DISTINCT * FROM player_counts WHERE player_count IS NOT NULL) GROUP BY app_id, collected_at::DATE
), followed AS (
  SELECT app_id, n, day, players, ln(1 + players) AS level, 0.0::DOUBLE AS up, 0.0::DOUBLE AS down, NULL::DOUBLE AS before,
    NULL::VARCHAR AS direction
  FROM days WHERE n = 1
  UNION ALL
  SELECT app_id, n, day, players, CASE WHEN u > 0.5 OR d > 0.5 THEN x ELSE level + 0.2 * (x - level) END,
    CASE WHEN u > 0.5 OR d > 0.5 THEN 0 ELSE u END, CASE WHEN u > 0.5 OR d > 0.5 THEN 0 ELSE d END, exp(level) - 1,
    CASE WHEN u > 0.5 THEN 'up' WHEN d > 0.5 THEN 'down' END
  FROM (SELECT t.*, f.level, ln(1 + t.players) AS x, greatest(0, f.up + ln(1 + t.players) - f.level - 0.1) AS u,
          greatest(0, f.down + f.level - ln(1 + t.players) - 0.1) AS d
        FROM followed f JOIN days t ON t.app_id = f.app_id AND t.n = f.n + 1)
)
SELECT app_id, day, direction, before AS players_before, players AS average_players FROM followed WHERE direction IS NOT NULL

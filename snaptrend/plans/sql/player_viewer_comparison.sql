-- Players and viewers per game over the hours in which both were counted.
WITH keys AS (
  SELECT DISTINCT app_id, nullif(lower(trim(regexp_replace(regexp_replace(app_name, '[™®©]', '', 'g'), '[ \t\r\n]+', ' ', 'g'))), '') AS game_key
  FROM app_names),
apps AS (SELECT app_id, date_trunc('hour', collected_at) AS slot, max(player_count) AS n FROM player_counts GROUP BY ALL),
played AS (SELECT game_key, slot, sum(n) AS players FROM apps JOIN keys USING (app_id) WHERE game_key IS NOT NULL GROUP BY ALL),
shown AS (
  SELECT nullif(lower(trim(regexp_replace(regexp_replace(game_name, '[™®©]', '', 'g'), '[ \t\r\n]+', ' ', 'g'))), '') AS game_key,
         date_trunc('hour', collected_at) AS slot, id, max(viewer_count) AS n
  FROM live_streams GROUP BY ALL),
watched AS (SELECT game_key, slot, sum(n) AS viewers FROM shown WHERE game_key IS NOT NULL GROUP BY ALL)
SELECT game_key, count(*) AS shared_slots, avg(players) AS average_players, avg(viewers) AS average_viewers,
  100 * avg(viewers) / nullif(avg(players), 0) AS viewers_per_100_players,
  CASE WHEN min(players) < max(players) AND min(viewers) < max(viewers) THEN corr(players, viewers) END AS correlation
FROM played JOIN watched USING (game_key, slot) WHERE players IS NOT NULL AND viewers IS NOT NULL GROUP BY game_key

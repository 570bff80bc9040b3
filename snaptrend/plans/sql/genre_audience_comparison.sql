-- Daily players and average viewers of every catalogue genre.
WITH genres AS (
  SELECT DISTINCT * FROM (
    SELECT nullif(lower(trim(regexp_replace(regexp_replace(name, '[™®©]', '', 'g'), '[ \t\r\n]+', ' ', 'g'))), '') AS game_key,
           unnest(string_split(genres, ', ')) AS genre
    FROM game_catalog) WHERE genre <> '' AND game_key IS NOT NULL),
apps AS (
  SELECT DISTINCT app_id, genre FROM app_names
  JOIN genres ON game_key = lower(trim(regexp_replace(regexp_replace(app_name, '[™®©]', '', 'g'), '[ \t\r\n]+', ' ', 'g')))),
counts AS (
  SELECT app_id, collected_at::DATE AS day, avg(player_count) AS n
  FROM (SELECT DISTINCT * FROM player_counts WHERE player_count IS NOT NULL) GROUP BY ALL),
played AS (SELECT genre, day, sum(n) AS players FROM counts JOIN apps USING (app_id) GROUP BY ALL),
polls AS (SELECT collected_at::DATE AS day, count(DISTINCT date_trunc('hour', collected_at)) AS polls FROM live_streams GROUP BY ALL),
shown AS (
  SELECT genre, date_trunc('hour', collected_at) AS slot, id, max(viewer_count) AS n FROM live_streams
  JOIN genres ON game_key = lower(trim(regexp_replace(regexp_replace(game_name, '[™®©]', '', 'g'), '[ \t\r\n]+', ' ', 'g')))
  WHERE viewer_count IS NOT NULL GROUP BY ALL),
watched AS (SELECT genre, day, sum(n) / any_value(polls) AS viewers FROM shown JOIN polls ON slot::DATE = day GROUP BY ALL)
SELECT genre, day, players, viewers, 100 * viewers / nullif(players, 0) AS viewers_per_100_players
FROM played FULL JOIN watched USING (genre, day)

WITH named AS (
  SELECT DISTINCT p.*, a.app_name FROM player_counts p JOIN app_names a ON a.app_id = p.app_id
  WHERE p.collected_at = (SELECT max(collected_at) FROM player_counts) AND a.app_name IS NOT NULL
)
SELECT n.app_id, n.app_name AS game_name, n.player_count, c.id AS catalog_id, c.genres, c.rating, c.ratings_count, n.collected_at
FROM named n LEFT JOIN game_catalog c
  ON nullif(lower(trim(regexp_replace(regexp_replace(n.app_name, '[™®©]', '', 'g'), '[ \t\r\n]+', ' ', 'g'))), '')
   = lower(trim(regexp_replace(regexp_replace(c.name, '[™®©]', '', 'g'), '[ \t\r\n]+', ' ', 'g')))

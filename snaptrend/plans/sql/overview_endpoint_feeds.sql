-- Top ten rows of each overview mart, filled as by one run per past snapshot.
WITH steam AS ({{player_overview_history}}),
videos AS (SELECT DISTINCT * FROM video_stats),
video_runs AS (SELECT t, lag(t) OVER (ORDER BY t) AS before FROM (SELECT DISTINCT collected_at AS t FROM videos)),
youtube AS (
  SELECT c.title AS name, c.view_count AS value, coalesce(c.view_count - p.view_count, 0) AS change, c.collected_at
  FROM videos c JOIN video_runs r ON r.t = c.collected_at
  LEFT JOIN videos p ON p.video_id = c.video_id AND p.collected_at = r.before
  WHERE c.view_count > 0),
streams AS (SELECT *, date_trunc('hour', collected_at) AS poll FROM live_streams),
groups AS (
  SELECT poll, game_id, game_name, CAST(sum(viewer_count) AS BIGINT) AS viewers, max(collected_at) AS collected_at FROM streams
  WHERE viewer_count > 100 AND regexp_full_match(game_name, '[a-zA-Z0-9 ]+')
    AND lower(trim(game_name)) NOT IN ('just chatting', 'i''m only sleeping', 'music', 'asmr', 'talk shows & podcasts',
        'science & technology', 'always on', 'special events', 'sports', 'retro', 'djs', 'art')
  GROUP BY poll, game_id, game_name QUALIFY max(collected_at) = max(max(collected_at)) OVER (PARTITION BY poll)),
earlier AS (SELECT poll + INTERVAL 4 HOUR AS poll, game_id, game_name, CAST(sum(viewer_count) AS BIGINT) AS viewers FROM streams GROUP BY ALL),
twitch AS (
  SELECT g.game_name AS name, g.viewers AS value, g.viewers - e.viewers AS change, g.collected_at
  FROM groups g LEFT JOIN earlier e USING (poll, game_id, game_name)),
marts AS (
  SELECT 'steam' AS platform, game_name AS name, steam_player_count AS value, steam_player_increase AS change, collected_at FROM steam
  UNION ALL SELECT 'youtube', * FROM youtube UNION ALL SELECT 'twitch', * FROM twitch)
SELECT platform, row_number() OVER (PARTITION BY platform
    ORDER BY value DESC NULLS LAST, name NULLS LAST, change NULLS LAST, collected_at NULLS LAST) AS position, name, value, change, collected_at
FROM marts QUALIFY position <= 10

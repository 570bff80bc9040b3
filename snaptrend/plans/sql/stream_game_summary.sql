-- Per game in the newest stream hour: streams, viewers, 4-hour change, top streamer of the last minute, mature flag.
WITH anchor AS (SELECT date_trunc('hour', max(collected_at)) AS h0 FROM live_streams),
hour_rows AS (
  SELECT * FROM live_streams
  WHERE collected_at >= (SELECT h0 FROM anchor) AND collected_at < (SELECT h0 FROM anchor) + INTERVAL 1 HOUR),
cur AS (
  SELECT * FROM hour_rows
  WHERE viewer_count > 100 AND regexp_full_match(game_name, '[a-zA-Z0-9 ]+')
    AND lower(trim(game_name)) NOT IN ('just chatting', 'i''m only sleeping', 'music', 'asmr', 'talk shows & podcasts',
        'science & technology', 'always on', 'special events', 'sports', 'retro', 'djs', 'art')),
g AS (
  SELECT game_id, game_name, count(id) AS total_streams, CAST(sum(viewer_count) AS BIGINT) AS total_viewers,
         bool_or(is_mature) AS is_mature_content, max(collected_at) AS collected_at
  FROM cur GROUP BY game_id, game_name),
ranked AS (
  SELECT game_id, date_trunc('minute', collected_at) AS bucket, user_name,
         row_number() OVER (PARTITION BY game_id, date_trunc('minute', collected_at)
                            ORDER BY viewer_count DESC, user_name ASC NULLS LAST) AS rn
  FROM hour_rows WHERE viewer_count IS NOT NULL),
top AS (SELECT game_id, bucket, user_name FROM ranked WHERE rn = 1),
earlier AS (
  SELECT * FROM live_streams
  WHERE collected_at >= (SELECT h0 FROM anchor) - INTERVAL 4 HOUR
    AND collected_at < (SELECT h0 FROM anchor) - INTERVAL 3 HOUR),
before AS (SELECT game_id, game_name, CAST(sum(viewer_count) AS BIGINT) AS v FROM earlier GROUP BY game_id, game_name)
SELECT g.game_name, top.user_name AS top_streamer, g.total_streams, g.total_viewers,
       g.total_viewers - b.v AS viewer_increase, g.is_mature_content, g.collected_at
FROM g
LEFT JOIN top ON top.game_id = g.game_id AND top.bucket = date_trunc('minute', g.collected_at)
LEFT JOIN before b ON b.game_id = g.game_id AND b.game_name = g.game_name
WHERE g.total_viewers > 0

-- Top ten of the stream overview by viewers, with four-hour growth.
WITH o AS ({{stream_overview}}),
g AS (
  SELECT *, CASE
      WHEN twitch_viewer_increase IS NULL OR twitch_viewer_increase = 0 THEN 0.0
      WHEN twitch_viewer_count - twitch_viewer_increase = 0 THEN NULL
      ELSE sign(twitch_viewer_increase) * sign(twitch_viewer_count - twitch_viewer_increase)
           * ((20000 * abs(twitch_viewer_increase) + abs(twitch_viewer_count - twitch_viewer_increase))
              // (2 * abs(twitch_viewer_count - twitch_viewer_increase))) / 100.0
    END AS twitch_growth_rate
  FROM o)
SELECT CAST(row_number() OVER w AS INTEGER) AS position, game_name, twitch_viewer_count, twitch_viewer_increase,
       twitch_growth_rate, collected_at
FROM g
WINDOW w AS (ORDER BY twitch_viewer_count DESC NULLS LAST, game_name ASC NULLS LAST,
             twitch_viewer_increase ASC NULLS LAST, twitch_growth_rate ASC NULLS LAST, collected_at ASC NULLS LAST)
ORDER BY position LIMIT 10

-- All popular-games rows by players with score tiers; a zero change counts as falling.
WITH p AS ({{popular_games}}),
b AS (SELECT game_name, steam_app_id, header_image, player_count, player_count_increase, review_score,
             CASE WHEN review_score >= 9 THEN 1 WHEN review_score >= 7 THEN 2 WHEN review_score >= 4 THEN 3 ELSE 4 END
               AS score_tier,
             CASE WHEN player_count_increase > 0 THEN 'up' ELSE 'down' END AS change_direction
      FROM p)
SELECT CAST(row_number() OVER w AS INTEGER) AS position, *
FROM b
WINDOW w AS (ORDER BY player_count DESC NULLS LAST, game_name ASC NULLS LAST, steam_app_id ASC NULLS LAST,
             header_image ASC NULLS LAST, player_count_increase ASC NULLS LAST, review_score ASC NULLS LAST,
             score_tier ASC NULLS LAST, change_direction ASC NULLS LAST)

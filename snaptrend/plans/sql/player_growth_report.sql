-- Top ten of the player overview by players, with growth rounded half away from zero on the exact quotient.
WITH o AS ({{player_overview}}),
g AS (
  SELECT *, CASE
      WHEN steam_player_increase IS NULL OR steam_player_increase = 0 THEN 0.0
      WHEN steam_player_count - steam_player_increase = 0 THEN NULL
      ELSE sign(steam_player_increase) * sign(steam_player_count - steam_player_increase)
           * ((20000 * abs(steam_player_increase) + abs(steam_player_count - steam_player_increase))
              // (2 * abs(steam_player_count - steam_player_increase))) / 100.0
    END AS steam_growth_rate
  FROM o)
SELECT CAST(row_number() OVER w AS INTEGER) AS position, game_name, steam_player_count, steam_player_increase,
       steam_growth_rate, collected_at
FROM g
WINDOW w AS (ORDER BY steam_player_count DESC NULLS LAST, game_name ASC NULLS LAST,
             steam_player_increase ASC NULLS LAST, steam_growth_rate ASC NULLS LAST, collected_at ASC NULLS LAST)
ORDER BY position
LIMIT 10

-- Popular-games rows ranked by players within each snapshot, then de-duplicated.
WITH p AS ({{popular_games}})
SELECT DISTINCT CAST(rank() OVER (PARTITION BY collected_at ORDER BY player_count DESC NULLS LAST) AS INTEGER)
       AS popularity_rank, *
FROM p

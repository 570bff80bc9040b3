WITH prices AS (
  SELECT * FROM discounts WHERE final_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY app_id, collected_at ORDER BY final_price, discount_percent NULLS LAST,
                             currency NULLS LAST, initial_price NULLS LAST) = 1
), compared AS (
  SELECT *, {'f': final_price, 'd': discount_percent, 'c': currency, 'i': initial_price} AS price,
    lag({'f': final_price, 'd': discount_percent, 'c': currency, 'i': initial_price}) OVER w AS previous
  FROM prices WINDOW w AS (PARTITION BY app_id ORDER BY collected_at)
), periods AS (
  SELECT *, collected_at AS valid_from, lead(collected_at) OVER (PARTITION BY app_id ORDER BY collected_at) AS valid_to
  FROM compared WHERE price IS DISTINCT FROM previous
), counts AS (
  SELECT DISTINCT * FROM player_counts WHERE player_count IS NOT NULL
)
SELECT p.app_id, p.valid_from, p.valid_to, p.currency, p.initial_price, p.final_price, p.discount_percent,
  NOT EXISTS (FROM periods e WHERE e.app_id = p.app_id AND e.currency IS NOT DISTINCT FROM p.currency
              AND e.valid_from < p.valid_from AND e.final_price < p.final_price) AS is_lowest,
  (SELECT avg(c.player_count) FROM counts c WHERE c.app_id = p.app_id AND c.collected_at >= p.valid_from
   AND (p.valid_to IS NULL OR c.collected_at < p.valid_to)) AS average_players
FROM periods p

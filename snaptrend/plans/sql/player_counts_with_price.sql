WITH prices AS (
  SELECT * FROM discounts WHERE final_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY app_id, collected_at ORDER BY final_price, discount_percent NULLS LAST,
                             currency NULLS LAST, initial_price NULLS LAST) = 1
)
SELECT p.app_id, p.player_count, p.collected_at, d.currency, d.initial_price, d.final_price, d.discount_percent,
  d.collected_at AS priced_at
FROM player_counts p ASOF LEFT JOIN prices d ON p.app_id = d.app_id AND p.collected_at >= d.collected_at

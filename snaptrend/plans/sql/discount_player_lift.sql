-- Mean players during each sale and over as many days before it.
WITH prices AS (
  SELECT app_id, collected_at::DATE AS day, discount_percent FROM discounts
  QUALIFY row_number() OVER (PARTITION BY app_id, collected_at::DATE
    ORDER BY collected_at DESC, final_price NULLS LAST, discount_percent NULLS LAST, currency NULLS LAST) = 1),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY day) AS nth,
         row_number() OVER (PARTITION BY app_id, discount_percent > 0 ORDER BY day) AS same
  FROM prices WHERE discount_percent IS NOT NULL),
sales AS (
  SELECT app_id, min(day) AS sale_start, max(day) AS sale_end, max(discount_percent) AS discount_percent
  FROM numbered WHERE discount_percent > 0 GROUP BY app_id, nth - same HAVING min(nth) > 1),
counts AS (SELECT DISTINCT * FROM player_counts WHERE player_count IS NOT NULL),
means AS (
  SELECT s.*,
    (SELECT avg(player_count) FROM counts c WHERE c.app_id = s.app_id AND c.collected_at::DATE < s.sale_start
       AND c.collected_at::DATE >= s.sale_start - CAST(s.sale_end - s.sale_start + 1 AS INT)) AS players_before,
    (SELECT avg(player_count) FROM counts c WHERE c.app_id = s.app_id AND c.collected_at::DATE BETWEEN s.sale_start AND s.sale_end) AS players_during
  FROM sales s)
SELECT *, (players_during - players_before) * 100 / nullif(players_before, 0) AS lift_pct FROM means

WITH days AS (
  SELECT day, row_number() OVER (ORDER BY day DESC) AS age FROM (SELECT DISTINCT collected_at::DATE AS day FROM discounts)
), prices AS (
  SELECT d.*, age FROM discounts d JOIN days ON d.collected_at::DATE = days.day WHERE age <= 2
  QUALIFY row_number() OVER (PARTITION BY app_id, age ORDER BY collected_at DESC, final_price NULLS LAST, discount_percent NULLS LAST, currency NULLS LAST) = 1
)
SELECT n.app_id, a.app_name AS game_name, n.currency, n.final_price, p.final_price AS previous_final_price,
  CASE WHEN n.currency = p.currency THEN n.final_price - p.final_price END AS price_change,
  n.discount_percent, p.discount_percent AS previous_discount_percent, n.discount_percent - p.discount_percent AS discount_change, n.collected_at
FROM prices n LEFT JOIN prices p ON p.app_id = n.app_id AND p.age = 2 LEFT JOIN app_names a ON a.app_id = n.app_id
WHERE n.age = 1

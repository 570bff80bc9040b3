WITH kept AS (
  SELECT *, date_trunc('hour', collected_at) AS hour FROM top_categories
  QUALIFY row_number() OVER (PARTITION BY date_trunc('hour', collected_at), id
    ORDER BY collected_at, rank NULLS LAST, name NULLS LAST, igdb_id NULLS LAST) = 1
), ranked AS (
  SELECT *, dense_rank() OVER (ORDER BY hour DESC) AS age,
    row_number() OVER (PARTITION BY hour ORDER BY collected_at, rank NULLS LAST, id, name NULLS LAST, igdb_id NULLS LAST) AS place
  FROM kept
)
SELECT n.id, n.name, n.igdb_id, n.place AS current_rank, p.place AS previous_rank, p.place - n.place AS rank_change, n.collected_at
FROM ranked n LEFT JOIN ranked p ON p.id = n.id AND p.age = 2
WHERE n.age = 1

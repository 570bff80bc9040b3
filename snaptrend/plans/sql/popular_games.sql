-- Newest players per listed app with increase, newest review score and ratio, and header image.
WITH pn AS (SELECT max(collected_at) AS t FROM player_counts),
pp AS (SELECT max(collected_at) AS t FROM player_counts WHERE collected_at < (SELECT t FROM pn)),
rn AS (SELECT max(collected_at) AS t FROM review_metas)
SELECT n.app_name AS game_name, n.app_id AS steam_app_id, i.header_image, c.player_count,
       c.player_count - p.player_count AS player_count_increase, r.review_score,
       CASE WHEN r.app_id IS NULL THEN NULL
            WHEN r.total_reviews > 0 THEN r.total_positive / r.total_reviews * 100
            ELSE 0.0 END AS positive_review_ratio,
       c.collected_at
FROM app_names n
JOIN player_counts c ON c.app_id = n.app_id AND c.collected_at = (SELECT t FROM pn)
LEFT JOIN (SELECT * FROM player_counts WHERE collected_at = (SELECT t FROM pp)) p ON p.app_id = n.app_id
LEFT JOIN (SELECT * FROM review_metas WHERE collected_at = (SELECT t FROM rn)) r ON r.app_id = n.app_id
LEFT JOIN app_images i ON i.app_id = n.app_id

-- Newest review totals per listed app; the previous day is matched by game name.
WITH rn AS (SELECT max(collected_at) AS t FROM review_metas),
rp AS (SELECT max(collected_at) AS t FROM review_metas WHERE collected_at < (SELECT t FROM rn)),
cur AS (SELECT n.app_name, r.* FROM app_names n JOIN review_metas r ON r.app_id = n.app_id
        WHERE r.collected_at = (SELECT t FROM rn)),
pre AS (SELECT n.app_name, r.* FROM app_names n JOIN review_metas r ON r.app_id = n.app_id
        WHERE r.collected_at = (SELECT t FROM rp))
SELECT c.app_name AS game_name, i.header_image,
       CASE WHEN c.total_reviews > 0 THEN c.total_positive / c.total_reviews * 100 ELSE 0.0 END AS positive_review_ratio,
       c.total_positive - p.total_positive AS positive_review_increase,
       c.total_negative - p.total_negative AS negative_review_increase,
       c.total_positive, c.total_negative, c.collected_at
FROM cur c
LEFT JOIN pre p ON p.app_name = c.app_name
LEFT JOIN app_images i ON i.app_id = c.app_id

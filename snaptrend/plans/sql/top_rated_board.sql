-- All top-rated rows by ratio to two decimals, with tiers, app id from the image link and directions.
WITH t AS ({{top_rated_games}}),
b AS (
  SELECT game_name, nullif(regexp_extract(header_image, 'apps/(\d+)', 1), '') AS app_id, header_image,
         round(positive_review_ratio, 2) AS positive_ratio, positive_review_increase, negative_review_increase,
         total_positive, total_negative,
         CASE WHEN round(positive_review_ratio, 2) >= 85 THEN 1 WHEN round(positive_review_ratio, 2) >= 75 THEN 2
              WHEN round(positive_review_ratio, 2) >= 50 THEN 3 ELSE 4 END AS ratio_tier,
         CASE WHEN positive_review_increase > 0 THEN 'up' WHEN positive_review_increase < 0 THEN 'down' ELSE 'flat' END
           AS positive_direction,
         CASE WHEN negative_review_increase > 0 THEN 'up' WHEN negative_review_increase < 0 THEN 'down' ELSE 'flat' END
           AS negative_direction,
         collected_at
  FROM t)
SELECT CAST(row_number() OVER w AS INTEGER) AS position, *
FROM b
WINDOW w AS (ORDER BY positive_ratio DESC NULLS LAST, game_name ASC NULLS LAST, app_id ASC NULLS LAST,
             header_image ASC NULLS LAST, positive_review_increase ASC NULLS LAST,
             negative_review_increase ASC NULLS LAST, total_positive ASC NULLS LAST, total_negative ASC NULLS LAST,
             ratio_tier ASC NULLS LAST, positive_direction ASC NULLS LAST, negative_direction ASC NULLS LAST,
             collected_at ASC NULLS LAST)

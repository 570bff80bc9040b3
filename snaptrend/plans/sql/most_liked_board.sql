-- All like-trend rows by likes with parsed change, display percent and tiers.
WITH t AS ({{video_like_trend}}),
d AS (
  SELECT video_id, title, channel_title, current_like_count, current_view_count,
         CAST(replace(replace(like_change_text, '+', ''), ',', '') AS BIGINT) AS change_value,
         CASE WHEN like_growth_pct IS NULL THEN NULL
              WHEN CAST(trunc(like_growth_pct) AS INTEGER) = 0 THEN 100
              ELSE CAST(trunc(like_growth_pct) AS INTEGER) END AS display_pct
  FROM t),
b AS (SELECT *, CASE WHEN display_pct > 100 THEN 1 WHEN display_pct > 90 THEN 2 WHEN display_pct > 70 THEN 3
                     WHEN display_pct > 50 THEN 4 WHEN display_pct > 30 THEN 5 ELSE 6 END AS ratio_tier FROM d)
SELECT CAST(row_number() OVER w AS INTEGER) AS position, *
FROM b
WINDOW w AS (ORDER BY current_like_count DESC NULLS LAST, video_id ASC NULLS LAST, title ASC NULLS LAST,
             channel_title ASC NULLS LAST, current_view_count ASC NULLS LAST, change_value ASC NULLS LAST,
             display_pct ASC NULLS LAST, ratio_tier ASC NULLS LAST)

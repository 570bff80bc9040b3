-- Top ten videos by views with growth counted only for positive changes.
WITH o AS ({{video_overview}}),
g AS (
  SELECT *, CASE WHEN current_view_count > view_count_change AND view_count_change > 0
      THEN ((20000 * view_count_change + (current_view_count - view_count_change))
            // (2 * (current_view_count - view_count_change))) / 100.0
      ELSE 0.0 END AS view_growth_rate
  FROM o WHERE current_view_count > 0)
SELECT CAST(row_number() OVER w AS INTEGER) AS position, title, channel_title, current_view_count, view_count_change,
       view_growth_rate, collected_at
FROM g
WINDOW w AS (ORDER BY current_view_count DESC NULLS LAST, title ASC NULLS LAST, channel_title ASC NULLS LAST,
             view_count_change ASC NULLS LAST, view_growth_rate ASC NULLS LAST, collected_at ASC NULLS LAST)
ORDER BY position LIMIT 10

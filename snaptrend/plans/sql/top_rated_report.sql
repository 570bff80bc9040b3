-- All top-rated rows by ratio, then positive increase.
WITH t AS ({{top_rated_games}})
SELECT CAST(row_number() OVER w AS INTEGER) AS position, *
FROM t
WINDOW w AS (ORDER BY positive_review_ratio DESC NULLS LAST, positive_review_increase DESC NULLS LAST,
             game_name ASC NULLS LAST, header_image ASC NULLS LAST, negative_review_increase ASC NULLS LAST,
             total_positive ASC NULLS LAST, total_negative ASC NULLS LAST, collected_at ASC NULLS LAST)

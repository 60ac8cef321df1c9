-- Each article's count for each week as last stored.
SELECT article, epiweek, view_count
FROM weekly_views
QUALIFY row_number() OVER (PARTITION BY article, epiweek ORDER BY record_id DESC) = 1

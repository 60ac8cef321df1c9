-- The comments that have a time, with its day and whole epiweek.
-- uses: calendar_days
SELECT comment_id, created_utc, forum, make_timestamp(created_utc * 1000000) AS created_at, day,
       epiweek, week_start
FROM forum_comments JOIN calendar_days ON day = make_timestamp(created_utc * 1000000)::DATE

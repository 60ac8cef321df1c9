-- uses: timed_comments
WITH labelled AS (
    SELECT date_trunc('week', day)::DATE + 6 AS week_end, year(day) AS year FROM timed_comments
), weeks AS (
    SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM labelled
), counts AS (
    SELECT week_end,
           (SELECT count(*) FROM labelled WHERE labelled.week_end = weeks.week_end) AS n_comments,
           (SELECT count(*) FROM labelled WHERE year = year(weeks.week_end)) AS year_total
    FROM weeks
), shares AS (
    SELECT *, n_comments / nullif(year_total, 0) AS year_share FROM counts
)
SELECT *, (year_share - min(year_share) OVER ())
              / nullif(max(year_share) OVER () - min(year_share) OVER (), 0) AS scaled_share
FROM shares

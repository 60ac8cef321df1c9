-- uses: comment_epiweek_shares, national_ili
SELECT epiweek, week_start,
       (year_share - min(year_share) OVER ())
           / nullif(max(year_share) OVER () - min(year_share) OVER (), 0) AS scaled_comments,
       (ili - min(ili) OVER ()) / nullif(max(ili) OVER () - min(ili) OVER (), 0) AS scaled_ili
FROM national_ili JOIN comment_epiweek_shares USING (epiweek)
WHERE epiweek BETWEEN 201440 AND 201552

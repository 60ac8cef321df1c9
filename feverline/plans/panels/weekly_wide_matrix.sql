-- uses: weekly_counts
SELECT epiweek,
       max(view_count) FILTER (article = 'velkar_fever') AS velkar_fever,
       max(view_count) FILTER (article = 'dry_rasp') AS dry_rasp,
       max(view_count) FILTER (article = 'unseen_fever') AS unseen_fever,
       max(view_count) FILTER (article = 'velkar_virus_type_b.2') AS virus_b2,
       max(view_count) FILTER (article = 'night_shakes_(medical)') AS night_shakes,
       max(view_count) FILTER (article = 'fièvre_de_lune') AS lune
FROM weekly_counts
GROUP BY epiweek

-- uses: fetched_views
SELECT * FROM fetched_views

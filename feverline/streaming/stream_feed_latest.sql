-- uses: feed_latest
SELECT * EXCLUDE (n_versions) FROM feed_latest

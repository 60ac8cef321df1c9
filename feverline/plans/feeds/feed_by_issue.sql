-- uses: published_versions
SELECT * FROM published_versions WHERE issue = 201453 OR issue BETWEEN 201540 AND 201552

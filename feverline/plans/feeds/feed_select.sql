SELECT record_id, feed, signal_name, location_code, epiweek, feed_value
FROM feed_records
WHERE feed = 'forecast' AND signal_name = 'sys_a' AND epiweek = 201601
   OR (epiweek = 201453 OR epiweek BETWEEN 201510 AND 201620)
      AND (feed IN ('gft', 'cdc', 'stateili', 'nidss_dengue', 'nowcast')
           OR feed = 'ght' AND signal_name = 'velkar fever'
           OR feed IN ('signals', 'sensors') AND signal_name IN ('lookup', 'pharmacy'))

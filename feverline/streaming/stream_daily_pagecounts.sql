-- uses: daily_pagecounts_load
SELECT * FROM daily_pagecounts_load

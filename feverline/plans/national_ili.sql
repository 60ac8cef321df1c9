-- National illness for each week as last revised.
-- uses: regional_ili
SELECT epiweek, issue, ili FROM regional_ili WHERE region_code = 'nat'

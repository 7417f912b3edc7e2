-- uses: judged_trips
SELECT * FROM judged_trips WHERE reason IS NOT NULL

-- uses: typed_observations
SELECT row_no, unnest(['tmax', 'tmin', 'prcp', 'awnd', 'snow']) AS element,
       unnest([sent.tmax, sent.tmin, sent.prcp, sent.awnd, sent.snow]) AS text,
       unnest([typed.tmax, typed.tmin, typed.prcp, typed.awnd, typed.snow]) AS number
FROM weather_observations sent JOIN typed_observations typed USING (row_no)

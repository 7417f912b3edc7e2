-- uses: typed_observations
SELECT * REPLACE (if(tmax < tmin, NULL, tmax) AS tmax, if(tmax < tmin, NULL, tmin) AS tmin) FROM typed_observations

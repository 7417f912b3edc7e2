-- uses: typed_observations
SELECT * REPLACE (if(prcp < 0, NULL, prcp) AS prcp, if(awnd < 0, NULL, awnd) AS awnd, if(snow < 0, NULL, snow) AS snow)
FROM typed_observations

WITH bodies AS (
    SELECT response_no, json_extract(body_json, '$[*]') AS records
    FROM weather_responses
    WHERE CASE WHEN json_valid(body_json) THEN json_type(body_json) = 'ARRAY' END
), responded AS (
    SELECT response_no, generate_subscripts(records, 1)::INT AS record_pos, unnest(records) AS record
    FROM bodies
    WHERE len([record FOR record IN records IF json_type(record) <> 'OBJECT']) = 0
), texts AS (
    SELECT * FROM weather_observations
    UNION ALL BY NAME
    SELECT response_no, record_pos, record ->> 'STATION' AS station, record ->> 'DATE' AS obs_date,
           record ->> 'TMAX' AS tmax, record ->> 'TMIN' AS tmin, record ->> 'PRCP' AS prcp,
           record ->> 'AWND' AS awnd, record ->> 'SNOW' AS snow
    FROM responded
)
SELECT row_no, response_no, record_pos, station,
       CASE WHEN regexp_full_match(obs_date, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d.*)?')
            THEN TRY_CAST(obs_date[:10] AS DATE) END AS date,
       CASE WHEN regexp_full_match(COLUMNS('tmax|tmin|prcp|awnd|snow'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(COLUMNS('tmax|tmin|prcp|awnd|snow') AS DOUBLE) END
FROM texts

-- Distribution of parsed satisfaction values per region slice.
WITH cur AS (
    SELECT * FROM survey_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY updated_at DESC) = 1
),
v AS (SELECT region, CASE WHEN regexp_full_match(trim(sat_overall, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(sat_overall, ' ' || chr(9)) AS DOUBLE) END AS sat_value FROM cur),
c AS (
    SELECT CASE WHEN grouping(region) = 1 THEN NULL ELSE region END AS region, sat_value, count(*) AS n FROM v
    GROUP BY GROUPING SETS ((region, sat_value), (sat_value)) HAVING grouping(region) = 1 OR region IS NOT NULL
)
SELECT region, sat_value, n::BIGINT AS n, n / sum(n) OVER (PARTITION BY region) AS share FROM c

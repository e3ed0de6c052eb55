WITH donors AS (
    SELECT here, there, 1 / greatest(km, 1) ** 2 AS weight
    FROM distances
    WHERE there IN (SELECT codigo_ibge FROM etl_weather)
    QUALIFY row_number() OVER (PARTITION BY here ORDER BY {km:exact}, there) <= 3
), estimates AS (
    SELECT here AS codigo_ibge, data,
        sum(weight * precipitacao_total_mm) / sum(weight) FILTER (precipitacao_total_mm IS NOT NULL) AS rain,
        sum(weight * temp_max_c) / sum(weight) FILTER (temp_max_c IS NOT NULL) AS high,
        sum(weight * temp_min_c) / sum(weight) FILTER (temp_min_c IS NOT NULL) AS low,
        sum(weight * temp_media_c) / sum(weight) FILTER (temp_media_c IS NOT NULL) AS mean
    FROM donors JOIN etl_weather ON codigo_ibge = there
    GROUP BY here, data
), grid AS (
    SELECT codigo_ibge, unnest((SELECT list(DISTINCT data) FROM etl_weather)) AS data FROM attach_coordinates
)
SELECT codigo_ibge, data, coalesce(own.precipitacao_total_mm, rain) AS precipitacao_total_mm,
    coalesce(own.temp_max_c, high) AS temp_max_c, coalesce(own.temp_min_c, low) AS temp_min_c,
    coalesce(own.temp_media_c, mean) AS temp_media_c, estacao_id IS NOT NULL AS observed,
    (own.precipitacao_total_mm IS NULL AND rain IS NOT NULL)::INTEGER
        + (own.temp_max_c IS NULL AND high IS NOT NULL)::INTEGER + (own.temp_min_c IS NULL AND low IS NOT NULL)::INTEGER
        + (own.temp_media_c IS NULL AND mean IS NOT NULL)::INTEGER AS n_estimated
FROM grid LEFT JOIN etl_weather own USING (codigo_ibge, data) LEFT JOIN estimates USING (codigo_ibge, data)

WITH days AS (
    SELECT *, least((day(data) + 9) // 10, 3) AS third FROM etl_weather
    WHERE precipitacao_total_mm IS NOT NULL AND temp_min_c IS NOT NULL
), complete AS (
    SELECT codigo_ibge, year(data), (3 * (month(data) - 1) + third)::INTEGER AS period,
        {precipitacao_total_mm:sum} AS rain, min(temp_min_c) AS coldest
    FROM days
    GROUP BY ALL
    HAVING count(*) = max(if(third < 3, 10, day(last_day(data)) - 20))
)
SELECT codigo_ibge, period, count(*)::INTEGER AS n_years, avg(rain) AS mean_rain_mm, min(rain) AS min_rain_mm,
    avg((rain < 10)::INTEGER) AS dry_share, avg((coldest <= 2)::INTEGER) AS frost_share
FROM complete
GROUP BY ALL

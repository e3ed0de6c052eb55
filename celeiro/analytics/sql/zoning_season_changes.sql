WITH labelled AS (
    SELECT {nome_cultura:fold|crop} AS cultura, codigo_ibge, {cod_solo:value} AS tipo_solo,
        split_part(safra, '/', 1) AS season, list_value(*COLUMNS('^dec[0-9]+$')) AS cells
    FROM zarc_riscos JOIN dim_municipality ON codigo_ibge = {geocodigo:value|code}
), cells AS (
    SELECT cultura, codigo_ibge, tipo_solo, {season:number|whole} AS ano,
        generate_subscripts(cells, 1)::INTEGER AS period,
        unnest(cells) AS cell
    FROM labelled
    WHERE cultura IS NOT NULL AND tipo_solo IS NOT NULL AND regexp_full_match({season:trim}, '[0-9][0-9][0-9][0-9]')
), risks AS (
    SELECT *, replace(cell, '%', '') AS bare, {bare:number} AS risk FROM cells
), levels AS (
    SELECT cultura, codigo_ibge, tipo_solo, ano AS season, period, min(risk) FILTER (risk > 0) AS level
    FROM risks GROUP BY ALL
), seasons AS (
    SELECT cultura, season AS ano, lag(season) OVER (PARTITION BY cultura ORDER BY season) AS ano_anterior
    FROM (SELECT DISTINCT cultura, season FROM levels)
    QUALIFY ano_anterior IS NOT NULL
), pairs AS (
    SELECT cultura, codigo_ibge, tipo_solo, ano, ano_anterior, period, bool_or(season = ano_anterior) AS was_zoned,
        bool_or(season = ano) AS is_zoned, min(level) FILTER (season = ano_anterior) AS earlier,
        min(level) FILTER (season = ano) AS later
    FROM levels JOIN seasons USING (cultura)
    WHERE season IN (ano, ano_anterior)
    GROUP BY ALL
)
SELECT cultura, codigo_ibge, tipo_solo, ano, ano_anterior,
    CASE WHEN NOT bool_or(was_zoned) THEN 'added' WHEN NOT bool_or(is_zoned) THEN 'withdrawn'
        WHEN bool_or(earlier IS DISTINCT FROM later) THEN 'changed' ELSE 'unchanged' END AS status,
    coalesce(list(period ORDER BY period) FILTER (earlier IS NULL AND later IS NOT NULL), []) AS opened,
    coalesce(list(period ORDER BY period) FILTER (earlier IS NOT NULL AND later IS NULL), []) AS closed,
    coalesce(list(period ORDER BY period) FILTER (later > earlier), []) AS riskier,
    coalesce(list(period ORDER BY period) FILTER (later < earlier), []) AS safer
FROM pairs
GROUP BY cultura, codigo_ibge, tipo_solo, ano, ano_anterior

WITH kept AS (
    SELECT {nome_cultura:fold|crop} AS cultura, codigo_ibge, {cod_solo:value} AS tipo_solo, COLUMNS('^dec[0-9]+$')
    FROM zarc_riscos JOIN dim_municipality ON codigo_ibge = {geocodigo:value|code}
), cells AS (
    SELECT * FROM kept UNPIVOT (risco_climatico FOR periodo_plantio IN (COLUMNS('^dec[0-9]+$')))
)
SELECT cultura, codigo_ibge, tipo_solo, periodo_plantio, risco_climatico
FROM cells
WHERE cultura IS NOT NULL AND {risco_climatico:value} IS NOT NULL

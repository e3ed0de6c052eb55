WITH counted AS (
    SELECT linha, nome_cultura, geocodigo, cod_solo, list_value(*COLUMNS('^dec[0-9]+$')) AS cells FROM zarc_riscos
)
SELECT cultura, linha, nome_cultura, {geocodigo:value} AS geocodigo, {cod_solo:value} AS cod_solo,
    len([cell FOR cell IN cells IF {cell:value} IS NOT NULL])::INTEGER AS filled_periods
FROM counted JOIN tracked_crops ON contains({nome_cultura:fold}, cultura)

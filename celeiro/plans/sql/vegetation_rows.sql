SELECT linha, {codigo_ibge:value} AS codigo_ibge, {ano:number|whole} AS ano,
    {ndvi_max_safra:number} AS ndvi_max_safra, {ndvi_mean_safra:number} AS ndvi_mean_safra
FROM ndvi_safras

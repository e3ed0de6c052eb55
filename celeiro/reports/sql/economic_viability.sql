WITH production AS (
    SELECT cultura, uf, ano, {qtde_produzida_ton:sum} AS tonnes, {area_plantada_ha:sum} AS area
    FROM etl_pam JOIN dim_municipality USING (codigo_ibge) GROUP BY ALL
), prices AS (
    SELECT cultura, uf, ano, nullif({valor_kg:mean}, 0) * 1000 AS price
    FROM etl_prices_monthly WHERE feed = (SELECT min(feed) FROM etl_prices_monthly) GROUP BY ALL
), valued AS (
    SELECT *, {nullif(tonnes, 0) * price / 1e6:cents} AS vgb FROM production LEFT JOIN prices USING (cultura, uf, ano)
)
SELECT cultura, uf, ano, tonnes AS producao_total_ton, {price:cents} AS preco_medio_anual_ton,
    {price * 1.2:cents} AS valor_teto_atingido, vgb AS vgb_apurado_milhoes,
    CASE WHEN area > 0 THEN {nullif(vgb, 0) * 1e6 / area:cents} END AS renda_media_hectare
FROM valued

SELECT mantenedor AS nome, (row_number() OVER (ORDER BY min(linha)))::INTEGER AS id_mantenedor, setor
FROM clean_cultivar_registry
WHERE cultivar IS NOT NULL AND cultura IS NOT NULL AND mantenedor IS NOT NULL
GROUP BY mantenedor, setor

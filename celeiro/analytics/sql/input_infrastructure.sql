WITH places AS (
    SELECT {microrregiao.id:value} AS microrregiao_id,
        (SELECT count(*) FROM etl_fertiliser_sites WHERE codigo_ibge = m.id AND {status_registro:fold} = 'ativo')
            AS sites,
        (SELECT {area_plantada_ha:sum} FROM etl_pam WHERE codigo_ibge = m.id AND ano = 2024) AS area
    FROM ibge_municipios m
    WHERE {m.id:value} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY linha) = 1
)
SELECT microrregiao_id, count(*) AS n_municipios, sum(sites)::BIGINT AS n_active_sites, sum(area) AS area_plantada_ha,
    sum(area) / nullif(sum(sites), 0) AS ha_per_site, count(*) FILTER (area > 0 AND sites = 0) AS n_unserved
FROM places
WHERE microrregiao_id IS NOT NULL
GROUP BY microrregiao_id

WITH RECURSIVE sites AS (
    SELECT nr_registro_estabelecimento AS site, {razao_social:fold} AS name,
        nullif(regexp_extract(regexp_replace(cnpj, '[^0-9]', '', 'g'), '^([0-9]{8})[0-9]{6}$', 1), '') AS root
    FROM etl_fertiliser_sites WHERE nr_registro_estabelecimento IS NOT NULL
), leaders AS (
    SELECT site, min(site) OVER (PARTITION BY root) AS leader FROM sites WHERE root IS NOT NULL
    UNION SELECT site, min(site) OVER (PARTITION BY name) FROM sites WHERE name IS NOT NULL
), steps AS (
    SELECT site AS here, leader AS there FROM leaders UNION SELECT leader, site FROM leaders
), reached AS (
    SELECT site AS origin, site AS here FROM sites
    UNION
    SELECT origin, there FROM reached JOIN steps USING (here) WHERE origin < there
), members AS (
    SELECT site, root, min(origin) AS group_id FROM sites JOIN reached ON here = site GROUP BY ALL
)
SELECT site AS nr_registro_estabelecimento, group_id, count(*) OVER (PARTITION BY group_id) AS n_sites,
    count(DISTINCT root) OVER (PARTITION BY group_id) AS n_roots
FROM members

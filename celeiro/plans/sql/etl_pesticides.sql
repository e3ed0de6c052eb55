WITH matched AS (
    SELECT {p.cultura:fold|crop} AS cultura, p.cultura AS cultura_raw, {nr_registro:value} AS nr_registro,
        {marca_comercial:value} AS marca_comercial, {ingrediente_ativo:value} AS ingrediente_ativo,
        {titular_de_registro:value} AS titular_registro, {classe:value} AS classe, {situacao:value} AS situacao,
        {praga_nome_comum:value} AS praga_comum
    FROM agrofit_produtos p
)
SELECT * FROM matched WHERE cultura IS NOT NULL

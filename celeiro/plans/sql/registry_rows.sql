WITH scrubbed AS (
    SELECT linha,
        {cultivar:value|undashed|trim|unquote|unmark|trim|filled} AS names,
        {nome_comum:value|undashed|trim|unquote|unmark|trim|filled} AS nome_original,
        {nome_cientifico:value|undashed|trim|unquote|unmark|trim|filled} AS nome_cientifico,
        {grupo_especie:value|undashed|trim|unquote|unmark|trim|filled} AS grupo_especie,
        {situacao:value|undashed|trim|unquote|unmark|trim|filled} AS situacao,
        {mantenedor:value|undashed|trim|unquote|unmark|trim|filled} AS mantenedor,
        {nr_formulario:value|undashed} AS nr_formulario, {nr_registro:value|undashed} AS nr_registro,
        {data_registro:date} AS data_reg, {data_validade:date} AS data_val
    FROM rnc_cultivares
), spellings AS (
    SELECT unnest([
        'Alocásia', 'Amarílis', 'Arália', 'Bicuíba', 'Bromélia', 'Caingá', 'Catuába', 'Cróton', 'Eufórbia',
        'Gipsófila', 'Guaraiúva', 'Magnólia', 'Orquídea', 'Peperômia', 'Pêra'
    ]) AS spelling
)
SELECT scrubbed.*, coalesce(spelling, nome_original) AS nome_comum
FROM scrubbed
LEFT JOIN spellings ON strip_accents(spelling) = if(nome_original = 'OrquÍdea', 'Orquidea', nome_original)

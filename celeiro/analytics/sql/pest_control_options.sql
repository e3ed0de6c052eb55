WITH uses AS (
    SELECT cultura, {praga_comum:fold} AS praga, nr_registro, ingrediente_ativo FROM etl_pesticides
    WHERE {situacao:fold} = 'registrado' AND nr_registro IS NOT NULL AND praga_comum IS NOT NULL
), listed AS (
    SELECT cultura, praga, {piece:fold} AS ingredient, count(DISTINCT nr_registro) AS n
    FROM (SELECT *, unnest(string_split(ingrediente_ativo, '+')) AS piece FROM uses)
    GROUP BY ALL
), ingredients AS (
    SELECT cultura, praga, count(*) AS n_ingredients, first(ingredient ORDER BY n DESC, ingredient) AS main_ingredient,
        max(n) AS main_products
    FROM listed WHERE ingredient <> '' GROUP BY ALL
)
SELECT cultura, praga, count(DISTINCT nr_registro) AS n_products, coalesce(n_ingredients, 0) AS n_ingredients,
    main_ingredient, coalesce(main_products, 0) AS main_products
FROM uses LEFT JOIN ingredients USING (cultura, praga)
GROUP BY ALL

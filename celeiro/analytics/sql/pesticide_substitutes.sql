WITH targets AS (
    SELECT DISTINCT nr_registro, cultura, {praga_comum:fold} AS praga FROM etl_pesticides
    WHERE nr_registro IS NOT NULL AND praga_comum IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY nr_registro) AS n FROM targets QUALIFY n >= 5
)
SELECT a.nr_registro AS registro_a, b.nr_registro AS registro_b, count(*) AS n_shared,
    count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b USING (cultura, praga)
WHERE a.nr_registro < b.nr_registro
GROUP BY a.nr_registro, b.nr_registro, a.n, b.n
HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))

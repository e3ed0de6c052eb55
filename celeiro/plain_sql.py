"""Reference queries in plain DuckDB SQL over the landing tables, used to verify each job's output.

The queries live in the ``sql`` folder next to each job's code and favour readability over scalability. A query
can select from another by its file name, and can apply the shared macros as ``{column:macro|macro}``.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path
from unicodedata import normalize

_TRIM = r"regexp_replace(@, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')"
_DAY = f"split_part({_TRIM}, ' ', 1)"
# DuckDB lacks NFKD normalisation, so translate ordinal signs, the no-break space and full-width letters and digits.
_VARIANTS = "ªº\N{NO-BREAK SPACE}" + "".join(
    filter(str.isalnum, map(chr, range(0xFF10, 0xFF5B)))
)
_MACROS = {
    "trim": _TRIM,
    "value": f"CASE WHEN {_TRIM} NOT IN ('', 'NA', 'N/A', 'nan', 'NaN', 'NULL', 'null') THEN @ END",
    "undashed": f"CASE WHEN {_TRIM} NOT IN ('-', '--') THEN @ END",
    "fold": _TRIM.replace(
        "@",
        f"lower(strip_accents(translate(@, '{_VARIANTS}', '{normalize('NFKD', _VARIANTS)}')))",
    ),
    "unquote": r"""regexp_replace(@, '(?s)^[''"](.*)[''"]$', '\1')""",
    "unmark": r"regexp_replace(regexp_replace(@, '<[^>]{0,30}>', '', 'g'), '\\+''', '''', 'g')",
    "filled": "nullif(@, '')",
    "finite": "CASE WHEN isfinite(@) THEN @ END",
    "points": "replace(@, ',', '.')",
    "number": rf"""CASE WHEN regexp_full_match({_TRIM}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST({_TRIM} AS DOUBLE)) THEN TRY_CAST({_TRIM} AS DOUBLE) END""",
    "whole": "TRY_CAST(trunc(@) AS INTEGER)",
    "date": f"""CASE WHEN regexp_full_match({_DAY}, '[0-9][0-9]?/[0-9][0-9]?/(19|20|21)[0-9][0-9]')
        THEN try_strptime({_DAY}, '%d/%m/%Y')::DATE
        WHEN regexp_full_match({_DAY}, '(19|20|21)[0-9][0-9]-[0-9][0-9]-[0-9][0-9]')
        THEN TRY_CAST({_DAY} AS DATE) END""",
    "code": f"left({_TRIM}, 7)",
    "crop": """[CASE WHEN words LIKE '%glycine max%' THEN 'soja' WHEN words LIKE '%zea mays%' THEN 'milho'
        WHEN words LIKE '%triticum aestivum%' THEN 'trigo' WHEN words LIKE '%gossypium hirsutum%' THEN 'algodao'
        WHEN words LIKE '%avena strigosa%' OR words LIKE '%avena sativa%' THEN NULL
        WHEN words LIKE '%saccharum%' THEN 'cana-de-acucar'
        WHEN words LIKE '% soja %' THEN 'soja' WHEN words LIKE '% milho %' THEN 'milho'
        WHEN words LIKE '% trigo %' THEN 'trigo' WHEN words LIKE '% algodao %' THEN 'algodao'
        WHEN words LIKE '% cana de acucar %' OR contains(' cana de acucar ', words) THEN 'cana-de-acucar' END
        FOR words IN [' ' || translate(@, '-_', '  ') || ' ']][1]""",
    "sum": "sum((@)::DECIMAL(38, 12))::DOUBLE",
    "mean": "(sum((@)::DECIMAL(38, 12))::DOUBLE / nullif(count(@), 0))",
    "exact": "(@)::DECIMAL(38, 9)",
    "cents": "round((@)::DECIMAL(38, 8), 2)::DOUBLE",
}


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load all queries in the package and ``extra_folders``, keyed by name, with dependencies inlined as CTEs."""
    files = (
        file
        for folder in (Path(__file__).parent, *extra_folders)
        for file in sorted(folder.rglob("*.sql"))
    )
    queries = {
        file.stem: re.sub(
            r"\{([^{}:]+):([a-z|]+)\}", _expand_macros, file.read_text("utf-8")
        )
        for file in files
    }
    dependencies = {
        name: sorted(queries.keys() & re.findall(r"(?:FROM|JOIN) (\w+)", sql))
        for name, sql in queries.items()
    }

    required_ctes: dict[str, list[str]] = {}
    for name in TopologicalSorter(dependencies).static_order():
        required_ctes[name] = list(
            dict.fromkeys(
                [
                    *(cte for dep in dependencies[name] for cte in required_ctes[dep]),
                    name,
                ]
            )
        )
    return {
        name: "WITH "
        + ",\n".join(f"{cte} AS (\n{queries[cte]})" for cte in ctes)
        + f"\nSELECT * FROM {name}"
        for name, ctes in required_ctes.items()
    }


def _expand_macros(placeholder: re.Match[str]) -> str:
    expression = placeholder[1]
    for macro in placeholder[2].split("|"):
        expression = _MACROS[macro].replace("@", expression)
    return expression

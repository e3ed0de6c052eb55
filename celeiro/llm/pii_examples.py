"""Synthetic labelled PII data for when no labels exist: random PII values and hard negatives embedded in corpus text."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NEUTRAL_KEYWORDS,
    Span,
    iban_remainder,
    passes_luhn,
)
from celeiro.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    checkpoint_and_cleanup,
    sanitized_text,
)
from celeiro.llm.sampling import bounded_sample

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
BACKGROUND_CHARS = 120

# Template placeholders: 9 is any digit, N a digit from 2 to 9, H a hex digit, W a word, and D, M and Y date parts.
# Formats that are PII even without a context keyword:
UNAMBIGUOUS_FORMATS = {
    "email": [
        "W[at]W[dot]com",
        "W.W [at] W [dot] org",
        "W(at)W.de",
        "W (at) W (dot) net",
        "W{at}W.fr",
        "Wé@W.fr",
    ],
    "ip": [
        "2HHH:HHH:HHHH::HHH:HHHH",
        "2HHH:HHHH:HHHH:HH:HHHH:HHHH:HHH:HHHH",
        "fe80::HHHH:HHHH:HHHH",
        "2HHH:HHH::H",
    ],
    "card": [
        *(f"N999{gap}9999{gap}9999{gap}9999" for gap in ("", " ", "-", ".")),
        "3799 999999 99999",
    ],
    "phone": [
        *("(N99) N99-9999", "N99-N99-9999", "N99.N99.9999", "+1 (N99) N99-9999"),
        *("0N 99 99 99 99", "(N9) 99999-9999"),
    ],
    "national_id": ["999-99-9999", "999.999.999-99"],
    "iban": [
        "AT00" + " 9999" * 4,
        "GB00 ABCE 9999 9999 9999 99",
        "FR00" + " 9999" * 5 + " 999",
        "ES00" + "9" * 20,
    ],
}
# Formats that are PII only when preceded by a context keyword:
AMBIGUOUS_FORMATS = {
    "email": ["W @ W.com"],
    "card": ["4999999999999"],
    "phone": [
        "N999999999",
        "N99-9999",
        "099 9999 9999",
        "0999/9999999",
        "N99 999 999",
        "099 99999999",
        "N99 N99 9999",
    ],
    "national_id": ["999999999", "999 99 9999", "99999999999"],
    "birth_date": ["D/M/Y", "M/D/Y", "D.M.Y", "Y-M-D"],
}
# Hard negatives, which only resemble PII:
NON_PII_FORMATS = [
    *(
        "978-9-99-999999-9",
        "9-999-99999-9",
        "Y-Y",
        "Y-M-D 99:99:99",
        "99:99:99",
        "9.9.9999.999",
        "99.999999",
    ),
    *(
        "N.999.999",
        "N99.999.999",
        "N 999 999",
        "99 99 9 999 99 9 99",
        "999 9999 99 9999 999",
        "Y Y Y Y",
        "1999999999",
    ),
    *(
        "1999999999999",
        "9999999999999999",
        "99999-9999",
        "W9999999",
        "W_999999999",
        "HH:HH:HH:HH:HH:HH",
        "W::H",
    ),
    *(
        "AB99 9999 9999 99",
        "XZ999999999999",
        "99 @ 9.99",
        "W @ 9.9",
        "HHHHHHHH-9999-9999-9999-HHHHHHHHHHHH",
        "H" * 32,
    ),
]


def generate_synthetic_examples(
    docs: DataFrame, count: int = 8000, background_rows: int = 500
) -> DataFrame:
    """Generate ``count`` short texts with ground-truth ``spans``, deterministically for a given input.

    The context around each inserted value comes from the middle of one of at most ``background_rows`` documents.
    """
    excerpt = F.substring(
        sanitized_text(), (F.length(sanitized_text()) / 2).cast("int"), BACKGROUND_CHARS
    )
    sample = bounded_sample(
        docs.select("doc_id", excerpt.alias("words")),
        background_rows,
        F.xxhash64("doc_id"),
    )
    backgrounds = [
        re.findall(r"[^\W\d_]+[,.]?", text) for text in sample["words"].to_pylist()
    ] or [[]]

    def generate_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield list(
                zip(
                    *(
                        _generate_example(Random(seed), backgrounds)
                        for seed in batch["id"].to_pylist()
                    ),
                    strict=True,
                )
            )

    # Checkpoint, because two Python operators in one stage would double the workers that each executor keeps alive.
    return checkpoint_and_cleanup(
        map_batches(
            docs.sparkSession.range(count),
            generate_batches,
            f"text string, spans {SPANS_SCHEMA}",
        ),
        "examples",
    )


def _generate_example(
    rng: Random, backgrounds: list[list[str]]
) -> tuple[str, list[Span]]:
    formats = rng.choice([UNAMBIGUOUS_FORMATS, AMBIGUOUS_FORMATS])
    kind = rng.choice(list(formats))
    value = _with_check_digits(kind, _fill_template(rng.choice(formats[kind]), rng))
    keywords = rng.choice(
        [CONTEXT_KEYWORDS[kind], CONTEXT_KEYWORDS[kind], "", "", NEUTRAL_KEYWORDS]
    )
    is_pii = (
        keywords == CONTEXT_KEYWORDS[kind]
        or formats is UNAMBIGUOUS_FORMATS
        and (not keywords or kind in ("email", "ip", "iban"))
    )
    if rng.random() < 0.3:
        value = _fill_template(rng.choice(NON_PII_FORMATS), rng)
        is_pii = False
        keywords = rng.choice(["", NEUTRAL_KEYWORDS])

    words = rng.choice(backgrounds)
    insert_index = rng.randint(0, len(words))
    prefix = "".join(f"{word} " for word in words[:insert_index])
    if keywords:
        prefix += rng.choice(keywords.split()) + rng.choice(
            [" ", ": ", " is ", " number ", " me on ", " no. "]
        )
    # Values are often adjacent to other numbers, such as an expiry date after a card number.
    elif rng.random() < 0.2:
        prefix += _fill_template(rng.choice(["99 ", "Y ", "99.99.99.99 "]), rng)
    suffix = _fill_template(rng.choice(["", "", "", ".", ",", " M/99", " 9999"]), rng)
    text = " ".join([prefix + value + suffix, *words[insert_index:]])
    return text, [Span(kind, len(prefix), len(prefix) + len(value))] if is_pii else []


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "9": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice(string.digits[2:]),
        "H": lambda: rng.choice("0123456789abcdef"),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))),
        "D": lambda: f"{rng.randint(1, 28):02}",
        "M": lambda: f"{rng.randint(1, 12):02}",
        "Y": lambda: str(rng.randint(1930, 2025)),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(
            number for number in candidates if passes_luhn(re.sub(r"\D", "", number))
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return value

"""Rule-based PII matching, candidate span generation and feature extraction for the PII classifier."""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "birth_date")
CONTEXT_CHARS = 40
MAX_NUMBER_DIGITS = 19

# Context keywords for each PII kind, in English, German, French, Spanish and Portuguese.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write reach kontakt courriel écrire correo escribir contato",
    "ip": "ip ipv address host client login logged adresse dirección endereço",
    "card": "card visa mastercard amex credit debit paid karte kreditkarte carte tarjeta cartão",
    "phone": "phone tel call mobile cell fax whatsapp telefon handy téléphone portable teléfono móvil telefone celular",
    "national_id": "ssn social security cpf taxpayer dni nif steuer ausweis sécurité identity identidad",
    "iban": "iban account bank transfer konto compte virement cuenta conta",
    "birth_date": "born birth birthday dob geboren geburtsdatum né née naissance nacido nacida nacimiento nascimento",
}
# Context keywords that indicate a number or code is not PII.
NEUTRAL_KEYWORDS = (
    "order invoice isbn version release build serial part item sku ticket total price amount sum population page "
    "tracking published updated timestamp checksum coordinates install "
    "rechnung bestellung facture commande factura pedido"
)
_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}
_NEUTRAL_KEYWORD_SET = frozenset(NEUTRAL_KEYWORDS.split())

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Spans never cross a line break and always contain at least one of these characters.
_PREFILTER_PATTERN = re.compile(r"[0-9@(\[{:]")
_AT = r"(?: ?[(\[{]at[)\]}] ?| ?@ ?)"
_DOT = r"(?: ?[(\[{]dot[)\]}] ?|\.)"
_CANDIDATE_PATTERNS = {
    "email": re.compile(
        rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]++(?:{_DOT}[\w-]++)++", re.IGNORECASE
    ),
    "ip": re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    "iban": re.compile(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    "birth_date": re.compile(
        r"\b(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})\b"
    ),
}
_NUMBER_CHUNK_PATTERN = re.compile(r"\(?\+?[0-9]++(?:(?:\)[.-]?|[(./-])[0-9]++)*+")
# Allowed digit counts for each numeric PII kind.
_DIGIT_COUNT_RANGES = {
    "phone": range(7, 16),
    "national_id": range(9, 12),
    "card": range(13, MAX_NUMBER_DIGITS + 1),
}
_DIGITS_PATTERN = re.compile(r"[0-9]+")
_WORD_PATTERN = re.compile(r"[^\W\d_]+")


class Span(NamedTuple):
    """A text span with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each line that could contain PII."""
    end = 0
    while match := _PREFILTER_PATTERN.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.start())
        end = len(text) if end < 0 else end
        yield start, end


def find_strict_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield a line's well-formed emails, IPv4 addresses, Luhn-valid card numbers and international phone numbers."""
    search_start = start
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text, start, end):
        email_start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        search_start = domain.start()
        if email_start < domain.start():
            search_start = domain.end()
            yield Span("email", email_start, domain.end())
    for match in _IP_PATTERN.finditer(text, start, end):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD_PATTERN.finditer(text, start, end):
        if 14 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE_PATTERN.finditer(text, start, end):
        if 10 <= len(_extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def find_candidate_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield possible PII spans in a line using loose, high-recall patterns.

    Every contiguous subsequence of adjacent numbers is yielded once for each kind that allows its digit count.
    """
    for kind, pattern in _CANDIDATE_PATTERNS.items():
        yield from (
            Span(kind, *match.span()) for match in pattern.finditer(text, start, end)
        )
    chunks = list(_NUMBER_CHUNK_PATTERN.finditer(text, start, end))
    digit_counts = [len(_extract_digits(chunk[0])) for chunk in chunks]
    for first, first_chunk in enumerate(chunks):
        n_digits = 0
        for last in range(first, len(chunks)):
            n_digits += digit_counts[last]
            separator = (
                text[chunks[last - 1].end() : chunks[last].start()]
                if last > first
                else " "
            )
            if n_digits > MAX_NUMBER_DIGITS or separator not in (" ", ") "):
                break
            span_start, span_end = first_chunk.start(), chunks[last].end()
            span_start += (
                text[span_start] == "(" and ")" not in text[span_start:span_end]
            )
            yield from (
                Span(kind, span_start, span_end)
                for kind, allowed in _DIGIT_COUNT_RANGES.items()
                if n_digits in allowed
            )


def extract_span_features(text: str, span: Span) -> list[int]:
    """Encode a span's format and surrounding context as small integer features."""
    value = text[span.start : span.end]
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + CONTEXT_CHARS]
    digit_groups = _DIGITS_PATTERN.findall(value) or [""]
    digits = "".join(digit_groups)
    sizes = [len(group) for group in digit_groups]
    words_before = _WORD_PATTERN.findall(before.lower())[::-1]
    words_after = _WORD_PATTERN.findall(after.lower())
    return [
        PII_KINDS.index(span.kind),
        len(value),
        len(digits),
        len(set(digits)),
        int(digits[:1] or 10),
        len(digit_groups),
        *(sizes[0], sizes[len(sizes) // 2], sizes[-1], min(sizes), max(sizes)),
        *map(value.count, " -./:(+@"),
        len(value) - len(value.rstrip(string.ascii_letters)),
        _is_well_formed(span.kind, value, digits),
        *map(_character_class, (before[-2:-1], before[-1:], after[:1], after[1:2])),
        len(_extract_digits(before + after)),
        _keyword_proximity(words_before, _CONTEXT_KEYWORD_SETS[span.kind]),
        _keyword_proximity(words_after, _CONTEXT_KEYWORD_SETS[span.kind]),
        _keyword_proximity(words_before, _NEUTRAL_KEYWORD_SET),
    ]


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_remainder(iban: str) -> int:
    """Return the IBAN's mod-97 checksum, which is 1 when the check digits are valid."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _is_well_formed(kind: str, value: str, digits: str) -> bool:
    if kind == "ip":
        try:
            return bool(ipaddress.ip_address(value))
        except ValueError:
            return False
    return (
        kind == "card"
        and passes_luhn(digits)
        or kind == "iban"
        and iban_remainder(value) == 1
    )


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS_PATTERN.findall(value))


def _character_class(character: str) -> int:
    return (
        3
        if character.isdigit()
        else 2 if character.isalpha() else 1 if character.strip() else 0
    )


def _keyword_proximity(words: list[str], keywords: frozenset[str]) -> int:
    """Score the first keyword in ``words`` by position (earlier is higher), or return 0 if there is none."""
    return next(
        (CONTEXT_CHARS - index for index, word in enumerate(words) if word in keywords),
        0,
    )

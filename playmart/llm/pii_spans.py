"""Rule-based PII detection, candidate span generation and span feature extraction."""

import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

RULE_BASED_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (*RULE_BASED_KINDS, "iban", "ssn", "secret")
CONTEXT_CHARS = 40

# Context keywords that indicate each kind of PII, and those that indicate a non-PII number or code.
PII_CUES = {
    "email": "email mail contact write",
    "ip": "ip ipv address host server client",
    "card": "card visa mastercard amex credit debit",
    "phone": "phone tel telephone call mobile cell fax telefon téléphone teléfono",
    "iban": "iban account bank konto compte cuenta",
    "ssn": "ssn social security",
    "secret": "password passwd pwd secret token key apikey bearer",
}
NON_PII_CUES = "order invoice isbn version build ref serial part sku commit checksum sha total date"

_CUE_WORDS = {
    kind: set(words.split()) for kind, words in (PII_CUES | {"": NON_PII_CUES}).items()
}
_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IPV4_RE = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD_RE = re.compile(r"[^\W\d_]+")

_AT = r"(?: ?[\[(]at[\])] ?| at | @ )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_OBFUSCATED_EMAIL_PATTERN = (
    rf"(?<![\w.+-])([\w.+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,4}})"
)
_IPV6_PATTERN = r"(?<![\w:])((?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{1,4})(?![\w:])"
_IBAN_PATTERN = r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
# High-recall (kind, prefilter, pattern) rules. Every pattern match also matches its cheap prefilter.
# Arrow runs the prefilters too, so they avoid lookarounds and engine-dependent classes such as \w.
_CANDIDATE_RULES = [
    (kind, re.compile(prefilter), re.compile(pattern))
    for kind, prefilter, pattern in [
        (
            "email",
            r"at[\])]| @ | at [^ ]+(?:\.[^ ]| ?[\[(]dot| dot )",
            _OBFUSCATED_EMAIL_PATTERN,
        ),
        ("ip", r":[0-9a-fA-F]*:", _IPV6_PATTERN),
        (
            "card",
            r"[0-9]{4}",
            r"(?<![0-9])(?=([0-9]{4}(?:[ ./-]?[0-9]{4}){3})(?![0-9]))",
        ),
        ("phone", r"[0-9]", r"(?<![\w+])(\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14})(?!\w)"),
        ("iban", r"[A-Z]{2}[0-9]", _IBAN_PATTERN),
        (
            "ssn",
            r"[0-9]{4}",
            r"(?<![\w-])([0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4})(?![\w-])",
        ),
        ("secret", r"[=:]", r"[=:] ?[\"']?([^\s\"']{5,200}[^\s\"'.,;])"),
        (
            "secret",
            r"[A-Za-z0-9_/+-]{20}",
            r"(?<![\w/+-])([A-Za-z0-9_/+-]{20,})(?![\w/+-])",
        ),
    ]
]
# Rule-based spans contain a digit or @, and candidates match a prefilter, so other texts have no spans.
PREFILTER_PATTERN = "|".join(
    ["[0-9@]", *(prefilter.pattern for _, prefilter, _ in _CANDIDATE_RULES)]
)


class Span(NamedTuple):
    """A PII kind and its half-open range ``[start, end)`` of code point offsets."""

    kind: str
    start: int
    end: int

    def order(self) -> tuple[int, int]:
        return PII_KINDS.index(self.kind), self.start


def _extract_digits(value: str) -> str:
    return "".join(filter(string.digits.__contains__, value))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the IBAN's mod-97 remainder, which is 1 if its check digits are valid."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_octet(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, scanning outward from each @ to avoid quadratic time on long letter runs."""
    last_end = 0
    for domain in _DOMAIN_RE.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield Span("email", start, last_end)


def find_rule_based_spans(text: str) -> list[Span]:
    """Find email and IPv4 addresses, Luhn-valid card numbers and international phone numbers.

    Each kind is matched left to right without overlap. Matches that fail validation are dropped.
    """
    rules = [
        ("ip", _IPV4_RE, lambda value: all(map(_is_octet, value.split(".")))),
        ("card", _CARD_RE, _is_card_number),
        ("phone", _PHONE_RE, lambda value: 9 <= len(_extract_digits(value)) <= 15),
    ]
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in rules:
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def find_candidate_spans(text: str) -> list[Span]:
    """Find candidate PII spans using high-recall patterns. The spans may overlap."""
    candidates = {
        Span(kind, *match.span(1))
        for kind, prefilter, pattern in _CANDIDATE_RULES
        if prefilter.search(text)
        for match in pattern.finditer(text)
    }
    return sorted(candidates)


def _passes_validation(kind: str, value: str, digits: str) -> bool:
    if kind == "card":
        return passes_luhn(digits)
    if kind == "iban":
        return iban_remainder(value) == 1
    if kind == "ssn":
        return (
            "001" <= digits[:3] < "900" and digits[3:5] != "00" and digits[5:] != "0000"
        )
    return kind == "ip" and ("::" in value or value.count(":") == 7)


def _cue_distance(words: list[str], kind: str) -> int:
    distances = (
        distance
        for distance, word in enumerate(reversed(words))
        if word in _CUE_WORDS[kind]
    )
    return next(distances, CONTEXT_CHARS)


def extract_span_features(text: str, span: Span) -> list[float]:
    """Build a feature vector from the span's kind, format and surrounding context."""
    value = text[span.start : span.end]
    length = span.end - span.start
    left_context = text[max(0, span.start - CONTEXT_CHARS) : span.start]
    right_context = text[span.end : span.end + 2]
    digits = _extract_digits(value)
    context_words = _WORD_RE.findall(left_context.lower())
    digit_group_lengths = [len(group) for group in re.findall(r"[0-9]+", value)] or [0]
    char_classes = [char.isdigit() + 2 * char.isupper() for char in value]
    return [
        *(span.kind == kind for kind in PII_KINDS),
        length,
        len(digits),
        len(digits) / length,
        sum(map(str.isupper, value)) / length,
        sum(map(str.islower, value)) / length,
        sum(char in string.hexdigits for char in value) / length,
        sum(left != right for left, right in zip(char_classes, char_classes[1:]))
        / length,
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        *(value.count(char) for char in " -./([:_"),
        len(digit_group_lengths),
        digit_group_lengths[0],
        digit_group_lengths[-1],
        max(digit_group_lengths),
        value.startswith("0"),
        _passes_validation(span.kind, value, digits),
        _cue_distance(context_words, span.kind),
        _cue_distance(context_words, ""),
        left_context.rstrip(" \"'").endswith(("=", ":")),
        any(map(str.isdigit, left_context[-2:])),
        any(map(str.isdigit, right_context)),
    ]

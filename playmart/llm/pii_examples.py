"""Generate labelled PII examples for unlabelled corpora by injecting synthetic values into real text.

All values are randomly generated, not taken from real people. Decoys are hard negatives: numbers
and codes that match the permissive candidate patterns but must not be redacted.
"""

import string
from random import Random

from playmart.llm.pii_spans import (
    PII_CUES,
    NON_PII_CUES,
    Span,
    iban_remainder,
    passes_luhn,
)

# Template placeholders: 9 = digit, N = digit from 2 to 9, A = uppercase letter, a = lowercase
# letter, h = hex digit, K = base-32 digit, x = any letter or digit. An @ or a dot in brackets or
# between spaces is spelled out as "at" or "dot". All other characters are literals.
_ALPHABETS = {
    "9": string.digits,
    "N": string.digits[2:],
    "A": string.ascii_uppercase,
    "a": string.ascii_lowercase,
    "h": string.hexdigits[:16],
    "x": string.ascii_letters + string.digits,
    "K": string.ascii_uppercase + string.digits[2:8],
}
# Formats that are PII regardless of context.
UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "aaaaa [@] aaaaaa [.] aaa",
        "aaa.aaaa(@)aaaaa(.)aa",
        "aaaaaa[@]aaaaa.aaa",
    ],
    "ip": [
        "hhhh:hhh:hhhh:h:hhhh:hhhh:hhh:hhhh",
        "hhhh:hhh::hhhh:hh",
        "hhhh:hhhh:hh::h",
    ],
    "card": ["N999.9999.9999.999", "N999/9999/9999/999", "N999 9999 9999 999"],
    "phone": [
        "(N99) N99-9999",
        "N99-N99-9999",
        "N99.N99.9999",
        "0N 99 99 99 99",
        "0N9 9999 9999",
    ],
    "iban": [
        "AA00 9999 9999 9999 9999 99",
        "AA00AAAA99999999999999",
        "AA00 9999 9999 9999 9999",
    ],
    "ssn": ["199-N9-999N", "4N9-9N-N999", "0N9-N9-9N99"],
    "secret": ["AAAA" + "K" * 16, "aaa_" + "x" * 36, "aa-" + "x" * 32, "x" * 40],
}
# Formats that are PII only when preceded by a cue word for their kind.
AMBIGUOUS_TEMPLATES = {
    "email": ["aaaaa @ aaaaaa . aaa"],
    "phone": ["N99N999999", "N99-9999", "0N999999999", "N99 999 999"],
    "ssn": ["1N9N9999N", "4N9 N9 999N"],
    "secret": [
        "h" * 18,
        "h" * 32,
        "h" * 40,
        "x" * 8,
        "x" * 12,
        "aaaaaa99!",
        "Aaaaaaaa9",
    ],
}
DECOY_TEMPLATES = [
    *(
        "N999-19-29",
        "19.09.1999",
        "19/09/2099",
        "1999-2099",
        "19:N9:N9",
        "9.9.9999",
        "N9.999.999",
    ),
    *(
        "N 999 999",
        "978-9-99-999999-9",
        "99 99 999 9 99",
        "9.9999999",
        "99999-9999",
        "9" * 13,
    ),
    *(
        "N999 9999 9999 9999",
        "9" * 16,
        "AA99 9999 9999 9999",
        "hh:hh:hh:hh:hh:hh",
        "9999 9999",
    ),
    *(
        "hhhhhhhh-hhhh-hhhh-hhhh-hhhhhhhhhhhh",
        "a" * 22,
        "A" + "a" * 25,
        "A" * 21,
        "999.999.9.999",
    ),
    *(
        "aaaa-aaaaaa-aaa-aaaaa-9999",
        "aaaaa://aaa.aaaaaa.aaa/aaaa/99",
        "aaaa: Aaaaaaaa",
        "aaa::aaa",
    ),
    *(
        "aaaa = aaaaaaa",
        "aaaaaa @ aaaaa.Aaaa",
        "aaaa_aaaaaaa_aaaaa_aaaa9",
        "aaaaa=999999",
    ),
]
# Ordinary words, domain names and code identifiers, which are not PII even after a cue word.
PROSE_DECOY_TEMPLATES = {
    "email": [
        "aa @ aaaaaaa.aaa",
        "aaaaa @ aaa.aaaaaaa.aaa",
        "aaaaaaaaa @ aaaaa.aa",
        "Aaaa @ 9.99",
    ],
    "secret": [
        *(
            "a" * 6,
            "a" * 9,
            "a" * 14,
            "Aaaaaaa",
            "Aaaaaaaaaaa",
            "aaaa-aaaaaa",
            "aaaaa(aaa)",
        ),
        *(
            "aaaaaaaaa_aaaaa_aaaaa_aaaaaa",
            "aaaAaaaAaaaaaaAaaaaaaaAaAa",
            "aaa_aaaaaa99_aaaaaa_aaaa",
        ),
        *(
            "AaaaaaaaAaaaaaaaaAaaaaAaaaaaaAaaa",
            "AAA_AAAAA_AAAAA_AAAAAAAA",
            "aaa/aaaa/aaaaaa/aaaa",
        ),
        *("aaaaaAAAAAaaaaaaaAaaaaaa", "__aaaaaa__", "aaaa.aaaaaaa"),
    ],
}
_CUE_SEPARATORS = (" ", ": ", "=", " is ", ' = "')


def _fill_template(template: str, rng: Random) -> str:
    value = "".join(rng.choice(_ALPHABETS.get(char, char)) for char in template)
    obfuscations = {
        "[@]": "[at]",
        "(@)": "(at)",
        " @ ": " at ",
        "[.]": "[dot]",
        "(.)": "(dot)",
    }
    for symbol, replacement in (obfuscations | {" . ": " dot "}).items():
        value = value.replace(symbol, replacement)
    return value


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    if kind == "card":
        digits = "".join(filter(str.isdigit, value))
        return value + next(
            check_digit
            for check_digit in string.digits
            if passes_luhn(digits + check_digit)
        )
    return value


def _random_cue_prefix(cues: str, rng: Random) -> str:
    cue = rng.choice(cues.split())
    return rng.choice([cue, cue.title(), cue.upper()]) + rng.choice(_CUE_SEPARATORS)


def inject_synthetic_value(passage: str, rng: Random) -> tuple[str, Span, bool]:
    """Insert a synthetic value at a random word boundary and return ``(text, span, is_pii)``."""
    templates = rng.choice(
        [
            UNAMBIGUOUS_TEMPLATES,
            UNAMBIGUOUS_TEMPLATES,
            AMBIGUOUS_TEMPLATES,
            AMBIGUOUS_TEMPLATES,
            PROSE_DECOY_TEMPLATES,
            None,
            None,
        ]
    )
    if templates is None:
        kind = ""
        is_pii = False
        value = _fill_template(rng.choice(DECOY_TEMPLATES), rng)
    else:
        kind = rng.choice(list(templates))
        is_pii = (
            templates is UNAMBIGUOUS_TEMPLATES
            or templates is AMBIGUOUS_TEMPLATES
            and rng.random() < 0.6
        )
        value = _with_check_digits(
            kind, _fill_template(rng.choice(templates[kind]), rng)
        )
    cue_probability = 0.7 if templates is PROSE_DECOY_TEMPLATES else 0.4
    has_cue = (
        templates is AMBIGUOUS_TEMPLATES and is_pii
    ) or rng.random() < cue_probability
    cues = (
        PII_CUES[kind] if is_pii or templates is PROSE_DECOY_TEMPLATES else NON_PII_CUES
    )
    cue_prefix = _random_cue_prefix(cues, rng) if has_cue else ""
    words = passage.split()
    insert_index = rng.randint(0, len(words))
    left_context = " ".join([*words[:insert_index], cue_prefix])
    suffix = '"' if cue_prefix.endswith('"') else rng.choice(["", "", ",", "."])
    text = " ".join([left_context + value + suffix, *words[insert_index:]])
    return text, Span(kind, len(left_context), len(left_context) + len(value)), is_pii

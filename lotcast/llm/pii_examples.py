"""Synthetic training data to bootstrap the PII model when a corpus has no annotated texts.

Examples contain random values in common PII formats and non-PII hard negatives, surrounded by random words. A model
trained only on them learns those formats and the cue words, but nothing about natural language.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotcast.llm.pii_rules import passes_luhn
from lotcast.llm.pii_tokens import CUE_WORDS

# Pattern syntax: # is a digit, {role} is a cue word or a value generated below, and <...> marks the PII span.
PATTERNS = {
    "email": [
        "<{word}@{word}.{word}>",
        "<{word}.{word}@{word}.{word}>",
        "<{word}.##@{word}#.{word}.{word}>",
        "<{word}##@{word}.{word}.{word}>",
        "<{word} at {word} dot {word}>",
        "<{word} [at] {word} [dot] {word}>",
    ],
    "ip": ["<{byte}.{byte}.{byte}.{byte}>"],
    "card": ["<{card}>"],
    "phone": [
        "<+# (###) ###-####>",
        "<+## ### #######>",
        "<(###) ###-####>",
        "<###-###-####>",
        "{phone} <(###) ###-####>",
        "{phone}{is}<### ### ####>",
        "{phone}{is}<## ## ## ## ##>",
        "{phone}{is}<#### #######>",
        "{phone} <###-####>",
        "<###.###.####>",
        "{phone}{is}<###-###-####>",
        "{phone}{is}<##########>",
        "{phone}{is}<### #### ####>",
    ],
    "name": [
        "{Title}. <{Word}>",
        "{Title} <{Word}>",
        "{Title}. <{Word} {Word}>",
        "{Title} <{Given} {Word}>",
        "<{Given} {Word}>",
        "<{Given} {Word}>",
        "<{Given} {A}. {Word}>",
        "{naming}{is}<{Word} {Word}>",
        "{naming}{is}<{Given} {Word}>",
        "{Title}. <{WORD}>",
        "{naming}: <{GIVEN} {WORD}>",
        "{naming}: <{WORD} {WORD}>",
        "<{Word} {Word}> {says}",
        "<{Word} {Word}> {says}",
        "<{Given} {Word}> {says}",
        "{naming}, <{Word} {Word}>",
        "{Title} <{Word} {Word}>",
        "{Title} <{Given}>",
        "<{Given} {Word}-{Word}>",
        "{Title}. <{A}'{Word}>",
    ],
    "address": [
        "<{number} {Word} {Street}>",
        "<{number} {Word} {Word} {Street}>",
        "at <{number} {Word} {Street}>",
    ],
    "birth_date": ["{birth}{is}<{date}>"],
    "national_id": [
        "<###-##-####>",
        "{identity}{is}<###-##-####>",
        "{identity}{is}<#########>",
    ],
    "iban": [
        "<{A}{A}## #### #### #### #### ##>",
        "<{A}{A}## {A}{A}{A}{A} #### #### #### ##>",
    ],
    "secret": [
        '{secret} = "<{code}>"',
        "{secret}{is}<{code}>",
        "{word}_{secret}=<{code}>",
        "{password}{is}<{code}>",
        "{password}{is}<{word}{number}>",
        "{password}: <{word}{word}>",
        "{password}=<{word}{word}>",
        "{password}: <{Word}>",
    ],
    "none": [
        "{number}",
        "{number} {Word}",
        "#.#",
        "#.#.#",
        "{number},###.##",
        "##:##",
        "{number}%",
        "({number})",
        "{date}",
        "{date}",
        "####-####",
        "#########",
        "{word}{number}",
        "{code}",
        "{bad_card}",
        "{bad_card}",
        "{bad_card}",
        "{byte}.3##.{byte}.{byte}",
        "@{word}",
        "{Given}",
        "{Word} {Street}",
        "{word} dot {word}",
        "{phone} {number}",
        "{secret} {number}",
        "{birth} {word} ####",
        "{naming} {word}. {Word}",
        "{A}{A}-{A}{A} #.#",
        "{Word} {Word}",
        "{Word} {Word}",
        "{WORD} {WORD}",
        "{Word} {says}",
        "{Word} {word} {says}",
        "{password} {word}",
        "{password} {word} {word}",
        "{secret}: {word}",
        "{naming} {word}",
        "{phone} {word}",
        "{title} {word}",
        "{word} at {word}",
        "at {word} at {word}",
        "{stutter}",
        "{stutter}",
        "{stutter}",
    ],
}

_DATE_TEMPLATES = (
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "{day} {Month} ####",
    "{Month} {day}, ####",
)
_TRAILING_PUNCTUATION = ("",) * 12 + (
    ",",
    ",",
    ".",
    ".",
    ":",
    "!",
    "?",
    "!!",
    "%%%",
    " |",
    " -",
)
_VALUE_DELIMITERS = (("", ""),) * 12 + ('""', '""', "''", "()", "[]")


def generate_pii_examples(
    spark: SparkSession, count: int = 4_000, seed: int = 42
) -> DataFrame:
    """Generate a DataFrame of synthetic ``text`` lines and their ``spans`` with ``kind``, ``start`` and ``end``."""
    return spark.createDataFrame(
        pa.Table.from_pylist(generate_synthetic_lines(count, seed))
    )


def generate_synthetic_lines(count: int, seed: int) -> list[dict]:
    """Generate the rows for :func:`generate_pii_examples`."""
    rng = random.Random(seed)
    choices = [
        (kind, pattern) for kind, patterns in PATTERNS.items() for pattern in patterns
    ]
    weights = [max(1, 4 / len(PATTERNS[kind])) for kind, _ in choices]

    def generate_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 8)))

    def randomize_case(text: str) -> str:
        return rng.choices([text, text.title(), text.upper()], [7, 2, 1])[0]

    def generate_filler() -> str:
        return "".join(
            f"{randomize_case(generate_word())}{rng.choice(_TRAILING_PUNCTUATION)} "
            for _ in range(rng.randint(0, 3))
        )

    def generate_card_number(is_valid: bool) -> str:
        while passes_luhn(digits := render_pattern("#" * 16)) != is_valid:
            continue
        return rng.choice(["", "", " ", "-"]).join(re.findall("....", digits))

    generators = {
        "word": generate_word,
        "Word": lambda: (generate_word() + generate_word())[:8].title(),
        "WORD": lambda: render_pattern("{Word}").upper(),
        "GIVEN": lambda: render_pattern("{Given}").upper(),
        "A": lambda: rng.choice(string.ascii_uppercase),
        "is": lambda: rng.choice([" ", ": ", ": ", f" {generate_word()} "]),
        "byte": lambda: str(rng.randrange(256)),
        "day": lambda: str(rng.randint(1, 28)),
        "number": lambda: str(rng.randrange(10 ** rng.randint(1, 4))),
        "date": lambda: render_pattern(rng.choice(_DATE_TEMPLATES)),
        "code": lambda: rng.randbytes(rng.randint(10, 24)).hex(),
        "card": lambda: generate_card_number(True),
        "bad_card": lambda: generate_card_number(False),
        "stutter": lambda: " ".join(
            [generators[rng.choice(list(CUE_WORDS))]()] * rng.randint(3, 16)
        ),
        **{
            role: lambda words=words: randomize_case(rng.choice(words))
            for role, words in CUE_WORDS.items()
        },
        **{
            role.title(): lambda words=words: rng.choice(words).title()
            for role, words in CUE_WORDS.items()
        },
    }

    def render_pattern(pattern: str) -> str:
        return re.sub(
            r"#|\{(\w+)\}",
            lambda match: (
                generators[match[1]]() if match[1] else str(rng.randrange(10))
            ),
            pattern,
        )

    def generate_line() -> dict:
        text, spans = generate_filler(), []
        for kind, pattern in rng.choices(choices, weights, k=rng.choice([1, 1, 1, 2])):
            prefix, *parts = re.split("[<>]", render_pattern(pattern))
            if parts:
                opening, closing = rng.choice(_VALUE_DELIMITERS)
                prefix, parts[1] = prefix + opening, closing + parts[1]
                spans.append(
                    {
                        "kind": kind,
                        "start": len(text + prefix),
                        "end": len(text + prefix + parts[0]),
                    }
                )
            text += f"{prefix}{''.join(parts)}{rng.choice(_TRAILING_PUNCTUATION)} {generate_filler()}"
        return {"text": text.rstrip(), "spans": spans}

    return [generate_line() for _ in range(count)]

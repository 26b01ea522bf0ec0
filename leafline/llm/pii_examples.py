"""Generate a small labelled dataset of synthetic examples to bootstrap the PII tagger.

Values are generated from random letters and digits, since only their shape matters. Real labelled
lines from the target corpus, with the same two columns, can supplement or replace this dataset.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from leafline.sources.tables import create_local_dataframe

# In a template, "<name n>" expands to n random characters from the named alphabet, and "<name n-m>" to between n and m.
_ALPHABETS = {
    "d": string.digits,
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "hex": string.digits + "abcdef",
    "AD": string.ascii_uppercase + string.digits,
    "any": string.ascii_letters + string.digits,
}
_WORD, _NAME = "<a 1-12>", "<A 1><a 2-9>"

# Each entry is (PII kind, context prefixes, value templates).
_PII_TEMPLATES = [
    (
        "email",
        ["", "email: "],
        ["<a 3-9>@<a 3-9>.<a 2-3>", "<a 3-9>.<d 2>@<a 4><d 1>.<a 7>.<a 3>"],
    ),
    (
        "email",
        ["", "email: "],
        ["<a 3-9> [at] <a 3-9> [dot] <a 2-3>", "<a 3-9>(at)<a 3-9>.<a 2-3>"],
    ),
    ("ip", [""], [".".join(["<d 1-3>"] * 4), ":".join(["<hex 2-4>"] * 8)]),
    (
        "card",
        ["", "card: "],
        ["<d 15-16>", "<d 4> <d 4> <d 4> <d 4>", "<d 4>-<d 4>-<d 4>-<d 4>"],
    ),
    (
        "phone",
        ["", "call "],
        ["+<d 1> (<d 3>) <d 3>-<d 4>", "(<d 3>) <d 3>-<d 4>", "<d 3>-<d 3>-<d 4>"],
    ),
    (
        "phone",
        ["phone: ", "Tel. ", "fax: "],
        ["<d 3-4> <d 6-7>", "<d 10>", "+<d 2> <d 2-3> <d 6-7>"],
    ),
    ("identifier", ["", "SSN: ", "IBAN: "], ["<d 3>-<d 2>-<d 4>", "<A 2><d 18-22>"]),
    (
        "secret",
        ["password=", "password: ", "secret=", "api_key="],
        ["<hex 12-32>", "<any 10-24>"],
    ),
    (
        "secret",
        ['token = "', 'secret = "', 'password = "', "Bearer "],
        ["<hex 24-48>", "<any 20-40>"],
    ),
    (
        "secret",
        [""],
        ["<A 4-9><d 1><AD 10-14>", "<A 10-16><d 1><A 3-7>", "<a 2-3>_<any 28-36>"],
    ),
    (
        "name",
        ["Mr. ", "Mrs. ", "Ms. ", "Dr. ", "Herr ", "Frau ", "Mme ", "Sra. "],
        [_NAME, f"{_NAME} {_NAME}"],
    ),
    (
        "address",
        [""],
        [f"<d 1-4> {_NAME} {street}" for street in ("Street", "Road", "Avenue")],
    ),
]

# Hard negatives: templates that resemble PII but are not.
_NON_PII_TEMPLATES = [
    "<d 1-4>",
    "<d 5-10>",
    "<d 4> <d 4>",
    "<d 4>-<d 4>",
    "(<d 1-4>)",
    "<d 4>-<d 2>-<d 2>",
    "<d 2>.<d 2>.<d 4>",
    "<d 2>:<d 2>",
    "$<d 1-3>,<d 3>.<d 2>",
    f"{_NAME} {_NAME}, {_NAME} <d 1>.<d 1>.",
    "<A 2> <A 2>-<A 2> <d 1>.<d 1>.",
    "<a 1><d 1>.<d 1-2>.<d 1>",
    "<a 6> <hex 40>",
    "<A 1-4><d 1-3>",
    f"<d 1-4> {_NAME} {_NAME}",
    '<a 4-8> = "<a 3-20>"',
    "https://<a 4-9>.<a 3>/<a 2>/<d 4>?<a 4>=<d 1>",
    "<A 4>-<A 1><a 6>-<A 1><a 9>: <A 3>",
    "@<a 4-9>",
    "password",
    "secret",
    "token",
    "call",
]

# Filler text templates: mostly prose, plus headings, all-caps text, tables and noise.
_PROSE_TEMPLATES = [_WORD] * 12 + [
    "<a 13-40>",
    _NAME,
    f"{_WORD},",
    f"{_WORD}. {_NAME}",
    f"{_WORD}. <A 1><a 0-24>",
    f"{_NAME}.",
]
_STYLES = [_PROSE_TEMPLATES] * 6 + [
    [_NAME, _NAME, "<A 1><a 0-2>.", f"{_NAME}.", f"{_NAME},"],
    ["<A 1-12>!!", "<A 12-30>!!", "<A 2-24>"],
    [f"{_WORD} |", f"{_NAME} |"],
    [f"{word}{symbol * 3}" for word in (_WORD, "<A 1><a 9-20>.") for symbol in "#*$%&"],
]


def generate_synthetic_examples(
    spark: SparkSession, num_lines: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate synthetic lines of ``text`` labelled with their PII ``spans``."""
    rng = random.Random(seed)
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return create_local_dataframe(
        spark, [_generate_line(rng) for _ in range(num_lines)], schema
    )


def _generate_line(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    style, text, spans = rng.choice(_STYLES), "", []
    for _ in range(rng.randint(1, 12)):
        random_value = rng.random()
        if random_value < 0.15:
            kind, prefixes, templates = rng.choice(_PII_TEMPLATES)
            prefix = rng.choice(prefixes)
            value = _fill_template(rng.choice(templates), rng)
            spans.append((kind, len(text + prefix), len(text + prefix + value)))
            text += (
                prefix
                + value
                + '"' * prefix.count('"')
                + rng.choice([" ", " ", " ", ", ", ". "])
            )
        else:
            text += (
                _fill_template(
                    rng.choice(_NON_PII_TEMPLATES if random_value < 0.25 else style),
                    rng,
                )
                + " "
            )
    return text.rstrip(), spans


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return "".join(
            rng.choices(
                _ALPHABETS[match[1]],
                k=rng.randint(int(match[2]), int(match[3] or match[2])),
            )
        )

    return re.sub(r"<(\w+) (\d+)(?:-(\d+))?>", expand_placeholder, template)

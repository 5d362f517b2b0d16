"""Synthetic PII training data for an unannotated corpus.

Synthetic identifiers are inserted into corpus excerpts, both in common formats and in formats that
the regex patterns miss. Non-PII numbers and symbols are inserted as unlabelled negative examples.
This lets the tagger learn the formats in context. No identifier is taken from a real person.
"""

from __future__ import annotations

import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.pii_patterns import PII_KINDS, Span, luhn_sum, find_pattern_spans
from wardlake.llm.sampling import uniform
from wardlake.llm.workers import apply_text_udf

# Placeholders: # is a digit, N a number up to 255, W a word from the text and H a hex string.
PII_TEMPLATES = {
    "email": (
        "W@W.com",
        "W.W@W.org",
        "W.##@W#.W.com",
        "W_W#@W-W.W.de",
        "W+W@W.net",
        "W [at] W [dot] com",
        "W.W(at)W.org",
    ),
    "ip": ("N.N.N.N", "N.N.N.N", "N[.]N[.]N[.]N"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+#-###-###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
    ),
}
NON_PII_TEMPLATES = (
    "N",
    "####",
    "#.#",
    "v#.##.#",
    "####-##-##",
    "##.##.####",
    "##:##:##",
    "$#,###.##",
    "##%",
    "(####)",
    "[N]",
    "N N N N",
    "@W",
    "(W)",
    "W-W",
    "W.W",
    "W + W",
    "W!! W?",
    "| W | W |",
    "http://W.W.com/W",
    'W = "H"',
    "H",
)

_EXAMPLES_TYPE = "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"
_SPAN_ARROW_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
_EXAMPLE_ARROW_TYPE = pa.struct(
    [("text", pa.string()), ("spans", pa.list_(_SPAN_ARROW_TYPE))]
)


def generate_labelled_examples(
    docs: DataFrame, num_documents: int = 1_000, examples: int = 8_000
) -> DataFrame:
    """Generate about ``examples`` short rows of ``text`` and ``spans`` from a hash-based sample of
    about ``num_documents`` rows of ``docs``. The output is deterministic for a given corpus.
    """
    total_docs = max(docs.count(), 1)
    examples_per_doc = -(-examples // min(total_docs, num_documents))

    def generate_block(block: pa.Array) -> pa.Array:
        return pa.array(
            [_generate_examples(text, examples_per_doc) for text in block.to_pylist()],
            pa.list_(_EXAMPLE_ARROW_TYPE),
        )

    sample = docs.where(uniform("doc_id") < num_documents / total_docs)
    return sample.select(
        F.inline(apply_text_udf(docs.sparkSession, generate_block, _EXAMPLES_TYPE))
    )


def _generate_examples(text: str, count: int) -> list[tuple[str, list[Span]]]:
    rng = Random(text)
    # Skip words with digits or an at sign: they may be real PII, which would go unlabelled.
    safe_words = [
        word for word in text.split(" ") if word and not set(word) & set("@0123456789")
    ]
    safe_words = safe_words or ["word"]
    filler_words = [
        word for word in safe_words if word.isalpha() and len(word) <= 12
    ] or ["word"]

    def sample_excerpt() -> str:
        start = rng.randrange(len(safe_words))
        return " ".join(safe_words[start : start + rng.randrange(8)])[:40]

    def build_example() -> tuple[str, list[Span]]:
        kind = rng.choice([*PII_KINDS, None, None, None])
        prefix = sample_excerpt() + rng.choice(
            [" "] * 6 + ["\n", ": ", " <", " | ", "!! "]
        )
        value = _render_template(
            rng.choice(PII_TEMPLATES.get(kind, NON_PII_TEMPLATES)),
            kind,
            filler_words,
            rng,
        )
        suffix = (
            rng.choice([" "] * 5 + [". ", ", ", ".\n", "\n", "> ", " | ", "!! "])
            + sample_excerpt()
        )
        line = prefix + value + suffix
        spans = (
            [Span(kind, len(prefix), len(prefix + value))]
            if kind
            else find_pattern_spans(line)
        )
        uppercased = line.upper()
        return (
            uppercased if rng.random() < 0.1 and len(uppercased) == len(line) else line
        ), spans

    return [build_example() for _ in range(count)]


def _render_template(
    template: str, kind: str | None, filler_words: list[str], rng: Random
) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(rng.choice([10, 100, 256, 256]))),
        "W": lambda: rng.choice(filler_words),
        "H": lambda: rng.randbytes(rng.randint(4, 20)).hex(),
    }
    value = "".join(
        generators[char]() if char in generators else char for char in template
    )
    if kind == "card":
        digits = "".join(filter(str.isdigit, value[:-1]))
        value = value[:-1] + str(-luhn_sum(digits + "0") % 10)
    return value

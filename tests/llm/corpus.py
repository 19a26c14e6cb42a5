"""Text generators for the corpus tests. All prose, insults and languages are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = {
    "aa": "ka ki ku ma mi mu na ni ta to".split(),
    "bb": "sch ber ein ung lich tz ö pf ach".split(),
    "cc": "ос ва ни ко ре ду ми шь".split(),
}
_FRAGMENTS = [
    *("'s", "'ll", "'", "'S", " ", "  ", "\n", "\t", "\xa0", "\x1c", "\x85", "\x00"),
    *(
        "a",
        "The",
        "ing",
        "re",
        "aaaa",
        "J̌",
        "İ",
        "ΑΣ",
        "é",
        "É",
        "ß",
        "µ",
        "日本語",
        "😀",
    ),
    *("1", "23", "²", "!", ".", ",", "====", "▁", "�", "\U0001e4d0"),
    *(
        "\N{IDEOGRAPHIC SPACE}",
        "<s>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


def generate_text(rng: random.Random, words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply `num_edits` random word substitutions, insertions or deletions."""
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[], [generate_text(rng, 1)], [words[i], generate_text(rng, 1)]]
        )
    return " ".join(words)


def generate_edge_case_texts(count: int = 300) -> list[str | None]:
    """Generate null, empty, duplicate and very long texts, plus random tokenizer edge cases."""
    rng = random.Random(1)
    fuzzed_texts = [
        "".join(rng.choices(_FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    ]
    long_texts = [
        generate_text(rng, 40_000),
        "a" * 20_001,
        generate_text(rng, 2000).replace(" ", ""),
    ]
    return [None, "", " " * 37, "twice", "twice", *long_texts, *fuzzed_texts]


def documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that may collide with an operator's own, plus one named with a dot and a backtick."""
    return df.withColumns({name: F.lit("extra") for name in (*names, "odd.`name")})

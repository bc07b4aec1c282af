"""Small test corpora. All text, including the insults, is synthetic."""

import random

from pyspark.sql import DataFrame

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Null, empty and blank strings, unusual whitespace, NUL, and 2- to 4-byte UTF-8 characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "\x00\x00 nul\x00inside \x1c not split either",
    "Größe ÉÉ 漢字 🙂🙂 " * 40,
    "la " * 400,
    "z" * 700,
]


def vocabulary(syllables: str, size: int = 300) -> list[str]:
    rng = random.Random(syllables)
    parts = syllables.split()
    return ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(size)]


WORDS = vocabulary("ka lo mi tun er sa vé dro pi un")


def generate_text(rng: random.Random, n_words: int, words: list[str] = WORDS) -> str:
    """Generate `n_words` random words in sentences of about ten words each."""
    separators = [" "] * 16 + [", ", ". ", ".\n"]
    return (
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(n_words)
        ).strip()
        + "."
    )


def make_near_duplicate(rng: random.Random, text: str, n_edits: int) -> str:
    """Return a near-duplicate of `text` with random words replaced or deleted."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choices(WORDS, k=rng.randint(0, 1))
    return " ".join(words)


def generate_duplicate_corpus(seed: int) -> list[tuple[int, str | None]]:
    """Generate exact and near-duplicates, a shared passage and edge cases with random sparse IDs."""
    rng = random.Random(seed)
    passage = generate_text(rng, 70)
    base_text = generate_text(rng, 200)
    texts = [generate_text(rng, rng.randint(1, 150)) for _ in range(25)]
    texts += [
        f"{generate_text(rng, rng.randint(1, 60))} {passage} {generate_text(rng, 9)}"
        for _ in range(20)
    ]
    texts += [make_near_duplicate(rng, base_text, rng.randint(0, 7)) for _ in range(40)]
    texts += [f"{texts[0]} {texts[1]} {texts[0]}", f"{passage}\t{passage} {passage}"]
    texts += texts[:6] + EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-50, 10**12), len(texts)), texts))


def table(spark, rows: list[tuple], schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    return spark.createDataFrame(rows, schema).coalesce(3)


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    rows = df.collect()
    values_by_id = {row["doc_id"]: tuple(row[name] for name in columns) for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id

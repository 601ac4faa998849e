"""Small test corpora covering edge cases. All text defined here is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakesmith.sources.literals import literal_rows
from tests.support import data_dir

SCHEMA = "doc_id long, text string, source string"

# Names the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = """
    doc variant count salt salts root line number content host seed shard tag start begin end size
    offset block first bucket chunk ids digest payload original pieces _block _position a.b
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "no break space\x1cis\x85not\x00white",
    "ÉCOLE İstanbul ΟΔΟΣ straße é ́x 日本語のテキスト 😀👍🏽 ▁a ▁ b",
    "it's they'll  I'd've\n\n\n  x 12345 3.14 <|endoftext|> <s> a<|startoftext|>b",
    "#*$%&|<> " * 12,
    "again " * 70,
    "ab" * 400,
]


def generate_text(seed: int, num_words: int, words_per_line: int = 12) -> str:
    """Generate lines of random words. Different seeds produce texts with almost no overlap."""
    rng = random.Random(seed)
    alphabet = "abcdefghijklmnöpé"
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, num_words, words_per_line)
    )


def mutate_text(text: str, seed: int, num_edits: int = 1) -> str:
    """Return `text` after `num_edits` random word replacements."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng.getrandbits(30), 1)
    return " ".join(words)


def odd_corpus() -> list[tuple]:
    """Build edge-case rows with duplicates, shared passages, a long text and null or reused IDs."""
    original = generate_text(1, 150)
    passage = generate_text(2, 60, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original,
        *(mutate_text(original, seed, 2) for seed in range(6)),
        *(
            f"{generate_text(10 + seed, 30)} {passage} {generate_text(20 + seed, 9)}"
            for seed in range(4)
        ),
        original.replace(" ", " \t "),
        f"{generate_text(3, 40)}\n{generate_text(4, 5)}\n{generate_text(3, 40)}",
        f"{generate_text(5, 40_000, 500)} {passage}",
        *EDGE_CASE_TEXTS[-2:],
    ]
    sources = ["web", "web", "books", None, "Ünï", ""]
    ids = random.Random(0).sample(range(-5, 100), len(texts))
    rows = [(doc_id, text, sources[doc_id % 6]) for doc_id, text in zip(ids, texts)]
    duplicate_row = (200, f"{generate_text(6, 45)}\n{passage}", "web")
    same_id_rows = [
        (201, f"{generate_text(seed, 25)}\n{generate_text(7, 30)}", "web")
        for seed in (8, 9)
    ]
    null_id_rows = [
        (None, original, None),
        (None, generate_text(30, 50), "web"),
        (None, None, None),
    ]
    return [*rows, duplicate_row, duplicate_row, *same_id_rows, *null_id_rows]


def load_sample_corpus(scale: str = "sf0.001") -> list[tuple]:
    """Load the sample documents as (doc_id, text, source) tuples."""
    table = pq.read_table(f"{data_dir(scale)}/documents.parquet")
    return [(row["doc_id"], row["text"], row["source"]) for row in table.to_pylist()]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of doc_id, text and source, plus all `INTERNAL_COLUMN_NAMES` columns."""
    return with_clashing_columns(literal_rows(spark, rows, SCHEMA).coalesce(3))


def make_document_rows(texts: Iterable[str | None], source: str = "web") -> list[tuple]:
    """Build one row per text, with sequential IDs starting at 0."""
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column containing the literal `extra` for each name in `INTERNAL_COLUMN_NAMES`."""
    return df.select("*", *(lit("extra").alias(name) for name in INTERNAL_COLUMN_NAMES))


def collect_and_check_passthrough(df: DataFrame) -> list[dict]:
    """Collect `df` as dicts, asserting that the clashing columns passed through unchanged."""
    rows = df.toArrow().to_pylist()
    assert all(row[name] == "extra" for row in rows for name in INTERNAL_COLUMN_NAMES)
    return rows


def sort_distinct_documents(rows: Iterable[Sequence]) -> list[tuple[int | None, str]]:
    """Return distinct (doc_id, text) pairs sorted by ID (nulls last), then by text hash."""

    def sort_key(document: tuple) -> tuple:
        digest = xxhash.xxh64_digest(document[1].encode(), 42)
        return (
            document[0] is None,
            document[0] or 0,
            int.from_bytes(digest, signed=True),
        )

    return sorted({(row[0], row[1] or "") for row in rows}, key=sort_key)


def key_of(row: dict) -> tuple[int | None, str]:
    """Return a result row's (doc_id, text) key, as used by `sort_distinct_documents`."""
    return row["doc_id"], row["text"] or ""

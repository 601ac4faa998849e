"""Token counting by batch encoding in an Arrow UDF that returns only lengths.

No shuffle is needed. A tokenizer uses about a hundred times the memory of its input, so long texts
are split at boundaries that cannot change the count, and the pieces of all texts are encoded in
batches of roughly equal byte size.
"""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakesmith.llm.documents import text_or_empty
from lakesmith.llm.staging import limit_arrow_batches

# A single space between letters or digits. It is never part of a whitespace run or special token,
# no Unicode composition crosses it, and it starts a new word.
_SAFE_BOUNDARY = re.compile(r"(?<=[^\W_]) (?=[^\W_])")

BatchTokenCounter = Callable[[list[str]], list[int]]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    limit: int = 2048,
    *,
    piece_chars: int = 512,
    batch_bytes: int = 1 << 14,
) -> DataFrame:
    """Add `n_bytes` (UTF-8), `n_tokens` and `over_limit` (`n_tokens > limit`) for each text.

    The tokenizer is a Hugging Face `.json` file or a SentencePiece `.model` file, and must not have
    tokens that span words. No special tokens are added and nothing is truncated or padded; special
    tokens already in a text are counted as the library counts them.

    A null or empty text has no tokens. A long text is split at the first safe boundary after every
    `piece_chars` characters, and is left unsplit where there is none. Rows are counted
    independently, regardless of id. Other columns pass through, and empty input returns no rows.
    """
    path = Path(tokenizer_path)
    if path.suffix not in _TOKENIZER_BACKENDS:
        raise ValueError(
            f"{path.name} is not one of the kinds {', '.join(_TOKENIZER_BACKENDS)}"
        )
    model, (load_counter, adds_prefix_space) = (
        path.read_bytes(),
        _TOKENIZER_BACKENDS[path.suffix],
    )

    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_batch = load_counter(model)
        for texts in batches:
            counts = np.zeros(len(texts), np.int64)
            pieces = (
                (row_index, piece)
                for row_index, text in enumerate(texts)
                for piece in split_at_safe_boundaries(
                    text.as_py(), piece_chars, adds_prefix_space
                )
            )
            for row_indices, batch in batch_by_size(pieces, batch_bytes):
                np.add.at(counts, row_indices, count_batch(batch))
            yield pa.array(counts)

    limit_arrow_batches(docs.sparkSession)
    with_counts = docs.withColumns(
        {
            "n_bytes": octet_length(text_or_empty()).cast("long"),
            "n_tokens": token_count(text_or_empty()),
        }
    )
    return with_counts.withColumn("over_limit", col("n_tokens") > limit)


def split_at_safe_boundaries(
    text: str, piece_chars: int, drop_space: bool
) -> Iterator[str]:
    """Split `text` into pieces without changing its total token count.

    The space at each boundary starts the next piece unless `drop_space` is set.
    """
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + max(1, piece_chars)):
        yield text[start : boundary.start()]
        start = boundary.end() if drop_space else boundary.start()
    yield text[start:]


def batch_by_size(
    pieces: Iterable[tuple[int, str]], batch_bytes: int
) -> Iterator[tuple[list[int], list[str]]]:
    """Group (row index, piece) pairs into batches, flushing each once it reaches `batch_bytes`."""
    row_indices, batch, size = [], [], 0
    for row_index, piece in pieces:
        row_indices.append(row_index)
        batch.append(piece)
        size += len(piece.encode())
        if size >= batch_bytes:
            yield row_indices, batch
            row_indices, batch, size = [], [], 0
    if batch:
        yield row_indices, batch


def _load_tokenizers(model: bytes) -> BatchTokenCounter:
    # Disable tokenizer parallelism because Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda batch: [
        *map(len, tokenizer.encode_batch_fast(batch, add_special_tokens=False))
    ]


def _load_sentencepiece(model: bytes) -> BatchTokenCounter:
    processor = SentencePieceProcessor(model_proto=model)
    return lambda batch: [*map(len, processor.encode(batch, num_threads=1))]


# File extension -> (loader, whether the library adds a prefix space to every text).
_TOKENIZER_BACKENDS = {
    ".json": (_load_tokenizers, False),
    ".model": (_load_sentencepiece, True),
}

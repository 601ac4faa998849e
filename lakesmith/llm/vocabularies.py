"""Tokenizer file lookup. Files are read on the driver and sent to executors in task closures."""

import os
from pathlib import Path


def vocabulary_path(name: str, folder: str | Path | None = None) -> Path:
    """Return the path of `name` in `folder` (default: the TOKENIZER_DIR environment variable)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)

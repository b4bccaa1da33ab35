"""Loading public tokenizer files in tasks, once per worker process."""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder``, which defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def load(content: str):
    """The tokenizer that a file's content describes, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(content)

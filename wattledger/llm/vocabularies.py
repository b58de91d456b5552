"""Helpers for broadcasting a tokenizer file to the executors and loading it once per worker."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

MAX_FILE_BYTES = 64 << 20


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, or ``default_name`` under ``$TOKENIZER_DIR`` if none is given."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{file} is too large for a vocabulary: over {MAX_FILE_BYTES} bytes"
        )
    return file.read_bytes()


def cache_per_worker(
    spark: SparkSession, content: bytes, loader: Callable[[bytes], Any]
) -> Callable:
    """Return a getter that lazily computes ``loader(content)``, cached per worker across tasks."""
    broadcast = spark.sparkContext.broadcast({"content": content})

    def get_or_load() -> Any:
        cache = broadcast.value
        if "loaded" not in cache:
            cache["loaded"] = loader(cache["content"])
        return cache["loaded"]

    return get_or_load

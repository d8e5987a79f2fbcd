"""Token counts per section of a document.

A document is encoded once, as a whole, because cutting it first would change
the tokens at the cuts. Byte-level tokens cover the text's bytes one after the
other, so token lengths give every token's span. Spans are then joined to the
sections by interval. A token that crosses a border counts for the section in
which it begins, so every token inside a section counts once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.workers import ship_by_value
from shoplens.llm.worker_text import word_encoder

# From a text to its sections: name, first character, character after the last.
Sections = Callable[[str], list[tuple[str, int, int]]]
COUNTS = "doc_id long, section string, n_chars long, n_tokens long, n_crossing long"


def title_and_body(text: str) -> list[tuple[str, int, int]]:
    """The first line with its line break, and the rest."""
    end = text.find("\n") + 1 or len(text)
    return [("title", 0, end), ("body", end, len(text))]


def byte_offsets(text: str, chars: np.ndarray) -> np.ndarray:
    """Where characters begin in the text's UTF-8 bytes."""
    raw = np.frombuffer(text.encode("utf-8"), np.uint8)
    if len(raw) == len(text):
        return chars
    return np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))[chars]


def count_tokens(docs: DataFrame, tokenizer: str, sections: Sections = title_and_body, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per document and section: doc_id, section, n_chars, n_tokens, n_crossing.

    ``n_crossing`` says how many of the section's tokens end beyond it.
    Sections may overlap or leave gaps; each is counted by itself. A null text
    counts as empty, and an empty section has no tokens. Repeated rows are
    counted each, and texts of any length are read whole. An empty table gives no
    rows; other columns are ignored. The tokenizer must be byte-level.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        vocabulary = encoder.tokenizer.get_vocab()
        widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        widths[list(vocabulary.values())] = list(map(len, vocabulary))  # one character stands for one byte
        for part, ids, after in (part for batch in batches for part in encoder.encode_parts(batch, 1)):
            rows = []
            for key, body, own in zip(part.column(0).to_pylist(), part.column(1).fill_null("").to_pylist(),
                                      np.split(ids, after[:-1])):
                ends = np.cumsum(widths[own])
                starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
                parts = sections(body)
                borders = byte_offsets(body, np.array([p[1:] for p in parts], np.int64).reshape(-1, 2))
                first, after = np.searchsorted(starts, borders[:, 0]), np.searchsorted(starts, borders[:, 1])
                inside = np.maximum(np.searchsorted(ends, borders[:, 1], "right"), first)
                rows += [(key, name, b - a, n, c) for (name, a, b), n, c in zip(
                    parts, np.maximum(after - first, 0).tolist(), np.maximum(after - inside, 0).tolist())]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string() if i == 1 else pa.int64())
                                                  for i, c in enumerate(zip(*rows))],
                                                 names=[c.split()[0] for c in COUNTS.split(", ")])

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(count, COUNTS)


ship_by_value(__name__)

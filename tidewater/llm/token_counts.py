"""Token counts of whole texts under a published tokenizer."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import slices
from tidewater.sources.tables import read_table

LIMIT = 4096
BATCH_BYTES = 1 << 20
LONG_CHARS = 1 << 15
# One space between two visible characters: no token reaches over it ("▁" stands for a space itself).
_BOUNDARY = re.compile("(?<=[^\\s▁]) (?=[^\\s▁])")


@lru_cache(maxsize=2)
def _counter(path: str):
    """A function from texts to their token counts, and whether the space at a cut is dropped."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        return (lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]), True
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (lambda texts: [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]), False


def cut_long(text: str, drop_space: bool, size: int = LONG_CHARS) -> list[str]:
    """Cut a text about every ``size`` characters, only where no token can cross.

    ``drop_space`` leaves out the space at a cut, for tokenizers that add one before each text.
    """
    parts, at = [], 0
    while len(text) - at > size and (cut := _BOUNDARY.search(text, at + size)):
        parts.append(text[at:cut.start()])
        at = cut.end() if drop_space else cut.start()
    return [*parts, text[at:]]


def _counts(batches: Iterator[pa.RecordBatch], path: str, limit: int) -> Iterator[pa.RecordBatch]:
    count, drop_space = _counter(path)
    for batch in batches:
        for part in slices(batch, limit=BATCH_BYTES):
            texts = pc.fill_null(part.column("text"), "")
            pieces = [cut_long(text, drop_space) for text in texts.to_pylist()]
            lengths = count([piece for text in pieces for piece in text])
            first = np.cumsum([0, *map(len, pieces[:-1])])
            tokens = np.add.reduceat(np.array(lengths, np.int64), first)
            yield pa.record_batch({"doc_id": part.column("doc_id"), "n_bytes": pc.cast(pc.binary_length(texts), pa.int64()),
                                   "n_tokens": pa.array(tokens), "over_limit": pa.array(tokens > limit)})


def token_counts(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """Count the tokens of every whole text, without begin, end or other added tokens.

    ``tokenizer`` is the path of a sentencepiece ``.model`` or a tokenizers ``.json`` file that every
    executor can open. Only lengths leave the tasks: doc_id, n_bytes (UTF-8), n_tokens and over_limit
    (more than ``limit`` tokens). A null text counts as empty. Batches hold about a megabyte of text
    whatever the number of rows, and longer texts are cut where no token can cross.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_counts, path=tokenizer, limit=limit), "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of ``documents`` under the 32k sentencepiece vocabulary in ``tokenizer_dir``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(read_table(spark, data_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))

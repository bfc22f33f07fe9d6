"""Token counts and packed sequences against the tokenizers' own results."""

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from tidewater.llm import packing
from tidewater.llm.packing import WordEncoder, hilbert_keys, pack_documents
from tidewater.llm.token_counts import token_counts

from .texts import DOCUMENTS, odd_rows


@pytest.fixture(scope="module")
def rows(spark, sf_dir):
    some = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", "source").orderBy("doc_id").limit(150)
    special = [(900_001, "<s> </s> <unk> [CLS] [SEP] <|endoftext|> ▁ a▁b  two  spaces\n", None, None),
               (900_002, "don't stop... (really?) 3.14, e-mail: a@b.c; A.B., x.,., É.. ß.", None, None)]
    return [tuple(r) for r in some.collect()] + special + odd_rows()


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "word_bpe_49k.json"])
def test_counts_equal_the_library_on_whole_texts(spark, rows, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        pieces = SentencePieceProcessor(model_file=path)
        count = lambda text: len(pieces.encode(text))
    else:
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    docs = spark.createDataFrame(rows, DOCUMENTS)
    expected = [(i, len((t or "").encode()), count(t or ""), count(t or "") > 4096) for i, t, *_ in rows]
    assert sorted(map(tuple, token_counts(docs, path).collect()), key=str) == sorted(expected, key=str)
    assert token_counts(docs.limit(0), path).count() == 0


def test_packing_keeps_every_token_once(spark, rows):
    from tokenizers import Tokenizer
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer = Tokenizer.from_file(path)
    rows = [r for r in {r[0]: r for r in rows}.values() if r[0] is not None]
    pieces = pack_documents(spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 as curve", "2 as ids"), path).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    assert set(documents) == {r[0] for r in rows}
    for i, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for p in sorted(documents[i], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096 and at & (at - 1) == 0


def test_remembered_strings_give_the_ids_of_whole_texts(monkeypatch):
    """Letters of many scripts, marks and punctuation in made-up order, with room for few strings."""
    monkeypatch.setattr(packing, "REMEMBERED", 400)
    rng = random.Random(12)
    parts = ["a", "B", "Cat", "'s", "'", "’s", "é", "É", "e\u0301", "ß", "İ", "Σ", "ΟΔΟΣ", "Привет", "한", "\u1112\u1161", "日本", "\u0338", "ﬁ",
             "1", "²", "_", "-", "...", "!?", "<", "<|", "|>", "<|endoftext|>", " ", " ", "  ", "\n", "\t", "\xa0"]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(5000)]
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text in texts:
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text
        assert len(encoder) < 300


def test_common_words_are_encoded_once(monkeypatch):
    """Rare words push out each other, not the words that come in every text."""
    monkeypatch.setattr(packing, "REMEMBERED", 400)
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    merge, merged = encoder.merge, []
    encoder.merge = lambda word: merged.append(word) or merge(word)
    letters = "abcdefghij"
    for k in range(2000):
        encoder.encode("the cat, the Straße! " + "".join(letters[int(d)] for d in str(10_000 + k)))
    assert len(merged) == 2003


def test_spellings_of_a_word_are_merged_once():
    """Capitals and punctuation after a word cost no further merges, and a rare word takes one place."""
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    merge, merged = encoder.merge, []
    encoder.merge = lambda word: merged.append(word) or merge(word)
    text = "Cat, cat CAT. Über über! ÜBER ΟΔΟΣ οδος Σ"
    assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(merged) == 5
    encoder.encode("Harbour.")
    assert "harbour" in encoder and "Harbour" not in encoder and "Harbour." not in encoder


def test_packing_repeated_rows_and_no_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    assert sorted((p.doc_id or 0) for p in pack_documents(docs, path).collect() if p.start == 0) == [0, 1, 1]
    assert pack_documents(docs.limit(0), path).count() == 0


def test_copies_of_a_document_go_to_different_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(k, f"some text number {k} " * (k % 40)) for k in range(300)]
    pieces = pack_documents(spark.createDataFrame(rows * 3, "doc_id long, text string"), path).where("start = 0").collect()
    assert len({(p.doc_id, p.sequence_id) for p in pieces}) == len(pieces) == 900


def test_the_curve_visits_every_cell_in_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()

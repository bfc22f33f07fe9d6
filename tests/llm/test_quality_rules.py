"""Quality counts against plain Python, and verdicts on texts of known quality."""

import random
import re
from collections import Counter

from tidewater.llm.quality_rules import judge_quality, passing_documents

from .texts import DOCUMENTS, odd_rows, words

COLUMNS = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def expected(doc_id, text):
    found = words(text)
    text = text or ""
    windows = [tuple(found[k:k + 3]) for k in range(len(found) - 2)]
    count = Counter(windows)
    inside = {k + j for k, window in enumerate(windows) if count[window] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if words(line)]
    return (doc_id, len(found), sum(len(w.decode()) for w in found), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside), len(found) < 50 or 100 * len(inside) > 50 * len(found))


def test_counts(spark, sf_dir):
    table = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    lines = [(77, "a b\n a b\na b\n\n\na b\r\n<#> & é\x1cé\n", "en", None)]
    for docs in (table, spark.createDataFrame(odd_rows() + lines, DOCUMENTS).selectExpr("*", "1 as key", "2 as kept")):
        found = judge_quality(docs).select(COLUMNS).collect()
        rows = docs.select("doc_id", "text").collect()
        assert sorted(map(tuple, found), key=str) == sorted((expected(*r) for r in rows), key=str)


def test_verdicts(spark, sf_dir):
    """Random letters and strings of symbols, made up for the test, go; the corpus's own clean texts stay."""
    rng = random.Random(2)
    table = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    letters = [" ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=rng.randrange(3, 12))) for _ in range(200)) for _ in range(5)]
    symbols = [" ".join("".join(rng.choices("#*$%&|<>{}=;", k=6)) for _ in range(200)) for _ in range(5)]
    junk = spark.createDataFrame([(10**9 + k, text, None, None) for k, text in enumerate(letters + symbols)], DOCUMENTS)
    found = judge_quality(table.union(junk)).collect()
    assert not any(r.kept for r in found if r.doc_id >= 10**9)
    assert not any(r.kept and r.base_failed for r in found)
    sound = [r.kept for r in found if r.doc_id < 10**9 and not r.base_failed]
    assert sum(sound) > 0.9 * len(sound)


def test_small_languages_keep_their_clean_texts(spark, sf_dir):
    """Two languages made up for the test, far below a hundredth of all words: one with a reference, one too small for it."""
    rng = random.Random(3)
    table = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    large = table.where("lang = 'en'").crossJoin(spark.range(40)).drop("id")

    def texts(lang, count, first):
        vocabulary = [f"{lang}{''.join(rng.choices('aeioubdklmnrst', k=rng.randrange(1, 7)))}" for _ in range(300)]
        weights = [1 / (k + 1) for k in range(300)]
        return [(first + k, " ".join(rng.choices(vocabulary, weights, k=200)), lang, None) for k in range(count)]

    letters = [(10**9 + 900 + k, " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=7)) for _ in range(200)), "qa", None)
               for k in range(5)]
    small = spark.createDataFrame(texts("qa", 60, 10**9) + texts("qb", 5, 10**9 + 500) + letters, DOCUMENTS)
    alone = {r.doc_id: r.kept for r in judge_quality(small).collect()}
    among = {r.doc_id: r.kept for r in judge_quality(large.union(small)).where("doc_id >= 1000000000").collect()}
    assert among == alone == {i: i < 10**9 + 900 for i in alone}


def test_passing_rows_keep_their_columns(spark):
    docs = spark.createDataFrame(odd_rows(), DOCUMENTS).selectExpr("*", "1 as key", "'yes' as kept")
    kept = {r.doc_id for r in judge_quality(docs).collect() if r.kept}
    passing = passing_documents(docs)
    assert passing.schema == docs.schema
    assert {r.doc_id for r in passing.collect()} == kept
    assert passing_documents(docs.limit(0)).count() == judge_quality(docs.limit(0)).count() == 0

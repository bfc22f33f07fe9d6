"""Repeated windows and passages against plain scans over all documents."""

import hashlib
import random
from collections import defaultdict

from tidewater.llm.passages import repeated_passages
from tidewater.llm.repeats import repeat_digests, without_repeats

from .texts import DOCUMENTS, odd_rows, sentence, words


def passages_corpus(seed, documents=80, length=60):
    rng = random.Random(seed)
    pool = [sentence(rng, length, 10**6) for _ in range(10)]
    rows = []
    for k in range(documents):
        text = sentence(rng, rng.randrange(0, 60), 10**6)
        for _ in range(rng.randrange(0, 4)):
            a = rng.randrange(0, length - 10)
            text += rng.choice(pool)[a if rng.random() < 0.5 else 0:] + sentence(rng, rng.randrange(0, 9), 10**6)
        rows.append((k * 5, rng.choice([" ", "\n", "  "]).join(text), None, None))
    rng.shuffle(rows)
    return rows


def expected_digests(rows, length=13):
    holder = {}
    for i, text, *_ in rows:
        found = words(text)
        for k in range(len(found) - length + 1) if i is not None else ():
            window = tuple(found[k:k + length])
            holder[window] = min(i, holder.get(window, i))
    out = []
    for i, text, *_ in rows:
        found = words(text)
        gone = [False] * len(found)
        for k in range(len(found) - length + 1) if i is not None else ():
            if holder[tuple(found[k:k + length])] < i:
                gone[k:k + length] = [True] * length
        kept = b" ".join(w for w, g in zip(found, gone) if not g)
        out.append((i, len(found), sum(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_digests_equal_a_plain_scan(spark):
    for rows in (passages_corpus(1), passages_corpus(2, 200, 20), odd_rows()):
        docs = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 as starts", "2 as half")
        assert sorted(map(tuple, repeat_digests(docs).collect()), key=str) == expected_digests(rows)


def test_rows_that_share_a_doc_id_lose_their_own_words_only(spark):
    rng = random.Random(12)
    shared = sentence(rng, 40, 10**6)
    rows = [(1, " ".join(shared), None, None)]
    rows += [(2, " ".join(sentence(rng, before, 10**9) + shared[cut:] + sentence(rng, 30, 10**9)), None, None)
             for before, cut in ((0, 0), (3, 5), (90, 0), (200, 20))]
    rows += [(2, " ".join(sentence(rng, n, 10**9)), None, None) for n in (5, 60, 400)] + rows[-1:]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    assert sorted(map(tuple, repeat_digests(docs).collect()), key=str) == expected_digests(rows)
    assert without_repeats(docs).count() == len(rows)


def test_rewritten_texts_hold_the_kept_words(spark):
    rows = passages_corpus(3) + [r for r in odd_rows() if r[0] not in (9, 10)]
    docs = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "'kept' as starts", "2 as half")
    left = without_repeats(docs)
    assert left.schema == docs.schema
    left = left.collect()
    digest = lambda text: hashlib.sha256(b" ".join(words(text))).hexdigest()
    assert sorted(((r.doc_id, digest(r.text)) for r in left), key=str) == sorted(((i, d) for i, _, _, d in expected_digests(rows)), key=str)
    before = {(i, text) for i, text, *_ in rows}
    untouched = {i for i, _, n, _ in expected_digests(rows) if not n}
    assert all((r.doc_id, r.text) in before for r in left if r.doc_id in untouched)
    assert {r.starts for r in left} == {"kept"}
    assert without_repeats(docs.limit(0)).count() == repeat_digests(docs.limit(0)).count() == 0


def expected_spans(rows, least=50):
    texts = {i: words(text) for i, text, *_ in rows if i is not None}
    holders = defaultdict(set)
    for i, found in texts.items():
        for k in range(len(found) - least + 1):
            holders[tuple(found[k:k + least])].add(i)
    spans = set()
    for i, found in texts.items():
        at = [k for k in range(len(found) - least + 1) if len(holders[tuple(found[k:k + least])]) > 1]
        while at:
            first = end = at[0]
            while at and at[0] <= end:
                end = at.pop(0) + least
            spans.add((i, first, end - first))
    return spans


def test_spans_equal_a_plain_scan(spark):
    for rows in (passages_corpus(4), odd_rows()):
        found = repeated_passages(spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 as start", "2 as at")).collect()
        assert {(r.doc_id, r.first_word, r.n_words) for r in found} == expected_spans(rows)
        assert all(r.other_doc_id != r.doc_id and r.earlier == (r.other_doc_id < r.doc_id) for r in found)


def test_rare_passages_under_a_very_common_beginning(spark):
    """Thousands of documents share 45 words; twenty pairs of them go on alike, and hundreds hold a longer common text."""
    rng = random.Random(9)
    common, more = sentence(rng, 45, 10**6), sentence(rng, 20, 10**6)
    rare = {k: sentence(rng, 6, 10**6) for k in range(20)}
    rows = []
    for k in range(6000):
        end = rare[k % 3000] if k % 3000 < 20 else more if k % 10 == 7 else sentence(rng, 6, 10**6)
        rows.append((k, " ".join(common + end + sentence(rng, 3, 10**9)), None, None))
    found = repeated_passages(spark.createDataFrame(rows, DOCUMENTS)).collect()
    longer = {k for k in range(6000) if k % 10 == 7 and k % 3000 >= 20}
    assert {(r.doc_id, r.first_word, r.n_words) for r in found} == \
        {(k + 3000 * j, 0, 51) for k in range(20) for j in range(2)} | {(k, 0, 65) for k in longer}
    assert {r.doc_id for r in found if not r.earlier} == {*range(20), min(longer)}


def test_no_documents(spark):
    assert repeated_passages(spark.createDataFrame([], DOCUMENTS)).count() == 0

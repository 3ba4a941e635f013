"""Collocations, vector codes and SentencePiece ids against plain-Python readings."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from array import array
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feedspark.llm import codes, collocations, pieces

SYLLABLES = ["ba", "De", "ki", "lo", "mÜ", "é", "x\x00"]
ODD_TEXTS = [None, "", " ", "\t\n\r\x0b\x0c", ".", "one", "a. b, c", "same words " * 400, "漢字 é İ ß x", "a\x1cb a\x1cb"]
CLASHING = ("key", "grp", "size", "phrase", "words", "place", "id", "label", "steps", "ids", "a", "n")


def documents(n: int) -> list[tuple]:
    rng = random.Random(11)
    sentence = lambda: " ".join(rng.choices(SYLLABLES, weights=[9, 7, 5, 3, 2, 1, 1], k=rng.randrange(1, 9)))
    texts = [rng.choice(". ;\n").join(sentence() for _ in range(12)) for _ in range(n)]
    return [(i, t, rng.choice([None, "und", "en", "de"])) for i, t in enumerate(texts + ODD_TEXTS + texts[:3])]


@pytest.fixture(scope="module")
def docs(spark):
    table = spark.createDataFrame(documents(60), "doc_id bigint, text string, lang string")
    return table.withColumns({name: F.lit(1) for name in CLASHING}).repartition(5)


def strongest(rows: list[tuple], least: int, top: int) -> set[tuple]:
    """Every phrase counted and rated by hand."""
    counts, found = {}, set()
    for _, text, lang in rows:
        count = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            count.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * frequent[q]}
        rated = []
        for p, a in frequent.items():
            if p not in covered:
                score, _, left, right = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                rated.append((-score, -a, " ".join(p).encode(), left, right))
        words = sum(a for p, a in count.items() if len(p) == 1)
        found |= {(lang, i, p.decode(), -a, left, right, words, -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(rated)[:top], 1)}
    return found


@pytest.mark.parametrize(("least", "top"), [(10, 2000), (3, 7)])
def test_collocations_are_those_counted_by_hand(docs, least, top):
    found = collocations.collocations(docs, least=least, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in found.collect()} == strongest(documents(60), least, top)


def test_phrases_meet_across_blocks_and_places(docs, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 500)
    monkeypatch.setattr(collocations, "PLACE_BYTES", 2000)
    assert {tuple(r) for r in collocations.collocations(docs).collect()} == strongest(documents(60), 10, 2000)


def test_sorted_phrases_equal_counting():
    rng = np.random.default_rng(2)
    rows, weights = rng.zipf(1.4, size=(5000, 3)) % 50, rng.integers(1, 4, 5000)
    expected = Counter()
    for row, weight in zip(map(tuple, rows.tolist()), weights.tolist(), strict=True):
        expected[row] += weight
    pointers, sizes = collocations.sorted_phrases(list(rows.T), weights, 6)
    assert dict(zip(map(tuple, rows[pointers].tolist()), sizes.tolist(), strict=True)) == {p: n for p, n in expected.items() if n >= 6}


def test_numbers_are_sent_in_as_few_bytes_as_they_need():
    for highest, width in ((0, 1), (255, 1), (256, 2), (65_536, 3), (2**31 - 1, 4)):
        numbers = np.array([0, highest // 3, highest, 1 if highest else 0])
        data = collocations.packed(numbers)
        assert len(data) == width * len(numbers)
        assert collocations.unpacked(data, len(numbers)).tolist() == numbers.tolist()
    assert not len(collocations.unpacked(collocations.packed(np.array([], np.int32)), 0))


def test_phrases_are_sent_in_few_bytes():
    rng = random.Random(6)
    text = " ".join("".join(rng.choices("etaoinshr", k=rng.randrange(2, 7))) for _ in range(50_000)).encode()
    sent = sum(len(words) + sum(map(len, phrases + counts)) for _, words, _, phrases, counts in collocations.sent_phrases(text, "en", range(2, 4), 20))
    assert sent < 4 * len(text)


def test_merging_phrases_takes_little_memory_for_each_word():
    n = 200_000
    text = " ".join(map("w{}".format, (np.random.default_rng(5).zipf(1.3, n) % 5000).tolist())).encode()
    tracemalloc.start()
    try:
        for _ in collocations.sent_phrases(text, "en", range(2, 4), 3):
            pass
        assert tracemalloc.get_traced_memory()[1] < 80 * n
    finally:
        tracemalloc.stop()


def vectors(n: int) -> list[tuple]:
    rng = np.random.default_rng(8)
    made = [[float(x) for x in row] for row in np.round(rng.normal(size=(n, 32)), 2)]
    made += made[:4] + [[0.0] * 32, [1e9] * 32]
    odd = [None, [], [None] + [0.5] * 31, [float("nan")] + [0.5] * 31, [float("inf")] * 32]
    return [(1000 - i, v, [None, 1, 1, 2][i % 4]) for i, v in enumerate(made + odd)]


def test_codes_name_the_nearest_entries(spark):
    rows = vectors(300)
    table = spark.createDataFrame(rows, "vec_id int, embedding array<double>, label int").withColumns({name: F.lit(1) for name in ("id", "steps", "n")})
    coded, books = codes.compress(table, parts=8, entries=20)
    good = sorted((i, label, v) for i, v, label in rows if v and all(x is not None and np.isfinite(x) for x in v))
    steps = np.clip(np.floor(np.array([v for _, _, v in good]) * 256), -codes.LARGEST, codes.LARGEST).astype(int).reshape(len(good), 8, 4)
    own = steps[:20].transpose(1, 0, 2).copy()
    for turn in range(3):
        distance = np.square(steps[:, :, None] - own[None]).sum(axis=3)
        best, error = distance.argmin(axis=2), distance.min(axis=2).sum(axis=1)
        for p, k in np.ndindex(8, 20):
            if turn < 2 and (best[:, p] == k).any():
                own[p, k] = steps[best[:, p] == k, p].sum(axis=0) // (best[:, p] == k).sum()
    by_label = Counter()
    for (_, label, _), e in zip(good, error.tolist(), strict=True):
        by_label[label] += e
    assert (books == own).all()
    assert {(r["vec_id"], r["label"], bytes(r["code"]), r["error"], r["label_error"]) for r in coded.collect()} == {
        (i, label, bytes(code), e, by_label[label]) for (i, label, _), code, e in zip(good, best.tolist(), error.tolist(), strict=True)}


def test_vectors_of_several_lengths_are_refused(spark):
    with pytest.raises(ValueError, match="components"):
        codes.compress(spark.createDataFrame([(1, [0.5] * 16, 1), (2, [0.5] * 32, 1)], "vec_id int, embedding array<double>, label int"))


def test_pieces_are_the_librarys(docs):
    model = pieces.model_file()
    library = SentencePieceProcessor(model_proto=model)
    found = {r["doc_id"]: (bytes(r["ids"]), r["decoded"]) for r in pieces.encode_and_decode(docs, model).collect()}
    for key, text, _ in documents(60):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert found[key] == (array("I", ids).tobytes(), library.decode(ids))


def test_any_mix_of_marks_and_spaces_is_segmented_as_a_whole():
    encoder, rng = pieces.PieceEncoder(pieces.model_file()), random.Random(3)
    assert encoder.apart
    for _ in range(3000):
        text = "".join(rng.choices("ab  ▁\n\t\x00é漢😀　<s> ", k=rng.randrange(14)))
        ids = encoder.library.encode(text, add_bos=True, add_eos=True)
        assert encoder.encode(text) == array("I", ids).tobytes()


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert collocations.collocations(none).count() == 0
    assert pieces.encode_and_decode(none, pieces.model_file()).count() == 0
    coded, books = codes.compress(spark.createDataFrame([], "vec_id int, embedding array<float>, label int"))
    assert coded.count() == 0 and books.size == 0


def test_jobs_cover_their_whole_tables(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    n = spark.read.parquet(f"{base}/documents.parquet").count()
    assert pieces.segmented_documents_job(spark, base).count() == n
    assert codes.compressed_vectors_job(spark, base).count() == spark.read.parquet(f"{base}/embeddings.parquet").where("embedding is not null").count()
    assert document_languages(collocations.document_collocations_job(spark, base)) <= {"en", "fr", "de", "es", "und"}


def document_languages(found) -> set[str]:
    return {r["lang"] for r in found.select("lang").distinct().collect()}

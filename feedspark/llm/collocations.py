"""Phrases whose words stand together far more often than apart.

Phrases are counted by sorting pointers to their first words.  The sort is a
multikey quicksort: pointers are split by one word of their phrase into less
than, equal to and greater than a pivot; those that are equal go on to the next
word, up to the greatest phrase length.  Pointers that end up together are the
occurrences of one phrase, so the size of their partition is its count, and a
partition that is too small is given up at once.

Before that, tasks merge equal phrases of a block of text, and send them to
the place that their words decide.  A phrase arrives at most once from each
block, however frequent it is, and all of one phrase arrive together.  Single
words go first: no phrase with an infrequent word is frequent, so longer
phrases are formed of the others alone.  Tasks know them by a bit map of fixed
size.  Where two words share a bit, more is sent, but nothing is missed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedspark.llm.tables import read_corpus, stored

#: Characters that end a piece of text; no phrase runs across them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Stands for the end of a piece; never part of UTF-8.
CUT = 0xFF
#: Blank for every other separator, the cut for piece ends, itself for all else.
SEPARATED = bytes(CUT if b in PIECE_ENDS else 0x20 if b == 0x09 else b for b in range(256))
#: Text bytes whose phrases are merged before they are sent, and text bytes for each place they are sent to.
BLOCK_BYTES = 8 << 20
PLACE_BYTES = 16 << 20
#: Bits of the map of frequent words.
WORD_BITS = 1 << 23


def words_of(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """The words of UTF-8 ``text`` with A-Z in lower case, and the number of the piece that each stands in."""
    data = np.frombuffer(text.lower().translate(SEPARATED), np.uint8)
    inside = (data != 0x20) & (data != CUT)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return words, np.searchsorted(np.flatnonzero(data == CUT), starts).astype(np.int32)


def sorted_phrases(keys: list[np.ndarray], weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """One pointer and the summed weight of each distinct phrase that weighs at least ``least``.

    ``keys[d][i]`` is word ``d`` of phrase ``i``.  All open partitions are
    split at the same time, each by a random pivot of its own.
    """
    random = np.random.default_rng(0)
    pointers, sizes = np.arange(len(weights), dtype=np.int32), np.array([len(weights)])
    for key in keys:
        open_pointers, open_sizes, equal = pointers, sizes[sizes > 0], []
        while len(open_pointers):
            starts = np.cumsum(open_sizes) - open_sizes
            words, heavy = key[open_pointers], weights[open_pointers]
            pivots = np.repeat(words[starts + random.integers(open_sizes)], open_sizes)
            sides = []
            for side in (words < pivots, words == pivots, words > pivots):
                counts = np.add.reduceat(side, starts, dtype=np.int64)
                kept = np.add.reduceat(heavy * side, starts, dtype=np.int64) >= least
                sides.append((open_pointers[side & np.repeat(kept, open_sizes)], counts[kept & (counts > 0)]))
            equal.append(sides.pop(1))
            open_pointers, open_sizes = (np.concatenate(x) for x in zip(*sides, strict=True))
        pointers, sizes = (np.concatenate(x) for x in zip(*equal, strict=True)) if equal else (pointers[:0], sizes[:0])
    if not len(pointers):
        return pointers, sizes
    starts = np.cumsum(sizes) - sizes
    return pointers[starts], np.add.reduceat(weights[pointers], starts, dtype=np.int64)


def equal_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number the distinct keys in order: each key's number, where each number first occurs, and how often."""
    bits = len(keys).bit_length()
    if len(keys) and int(keys.max()) < 1 << (63 - bits):
        order = keys << bits  # much faster than argsort
        order |= np.arange(len(keys))
        order.sort()
        order &= (1 << bits) - 1
    else:
        order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    del ordered
    numbers = np.empty(len(keys), np.int32)
    numbers[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return numbers, order[new], np.diff(np.flatnonzero(new), append=len(keys))


def without_rare(code: np.ndarray, piece: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words marked in ``frequent``, and new piece numbers that also part words which lost others between them."""
    at = np.flatnonzero(frequent[code])
    return code[at], np.cumsum((np.diff(at, prepend=-2) != 1) | (np.diff(piece[at], prepend=-1) != 0))


def merged_phrases(code: np.ndarray, n: int, piece: np.ndarray, lengths: range) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length the distinct phrases, as a row of word numbers below ``n`` for each position, and their counts."""
    prefix = np.zeros(len(code), np.int32)
    for length in range(1, lengths.stop):
        at = np.flatnonzero(piece[:max(0, len(piece) - length + 1)] == piece[length - 1:]).astype(np.int32)
        keys = prefix[at].astype(np.int64)
        keys *= n
        keys += code[at + (length - 1)]
        numbers, first, counts = equal_runs(keys)
        prefix[at] = numbers
        first = at[first]
        del keys, numbers, at
        if length in lengths:
            yield np.stack([code[first + k] for k in range(length)]), counts.astype(np.int32)


def places_of(hashes: np.ndarray, phrases: np.ndarray, places: int) -> np.ndarray:
    """Where each phrase goes, decided by all of its words."""
    mixed = np.zeros(phrases.shape[1], np.uint64)
    for column in phrases:
        mixed = (mixed ^ hashes[column]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed % np.uint64(places)).astype(np.int64)


def squeezed(data: bytes) -> bytes:
    """``data`` compressed, behind its length."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def restored(data: pa.Buffer) -> bytes:
    """What :func:`squeezed` got."""
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def packed(numbers: np.ndarray) -> bytes:
    """Integers below 2 ** 31: their lowest bytes together, then the next ones, up to the highest that any of them needs."""
    needed = max(1, math.ceil(int(numbers.max(initial=0)).bit_length() / 8))
    return numbers.astype("<i4").reshape(-1, 1).view(np.uint8).T[:needed].tobytes()


def unpacked(data: bytes, n: int) -> np.ndarray:
    """The ``n`` integers that :func:`packed` got, in one row."""
    numbers = np.zeros((n, 4), np.uint8)
    if n:
        planes = np.frombuffer(data, np.uint8).reshape(-1, n)
        numbers[:, :len(planes)] = planes.T
    return numbers.view("<i4").ravel()


def sent_phrases(text: bytes, group: str, lengths: range, places: int,
                 frequent: bytes | None = None) -> Iterator[tuple[int, bytes, list[int], list[bytes], list[bytes]]]:
    """The merged phrases of a text for each place: their words, and for each length how many there are, word numbers and counts.

    Words are numbered in their order, as sorted words compress better.
    """
    words, piece = words_of(text)
    table = words.dictionary_encode()
    del words
    order = pc.sort_indices(table.dictionary)
    spelled = table.dictionary.take(order).to_numpy(zero_copy_only=False)
    n = len(spelled)
    rank = np.empty(n, np.int32)
    rank[order.to_numpy()] = np.arange(n)
    seed = zlib.crc32(group.encode())
    hashes, code = np.array([zlib.crc32(w, seed) for w in spelled], np.uint64), rank[table.indices.to_numpy()]
    del table, order, rank
    if frequent is not None:
        bit = hashes % np.uint64(WORD_BITS)
        held = np.frombuffer(frequent, np.uint8)[bit >> np.uint64(3)] >> (7 - (bit & np.uint64(7)).astype(np.uint8)) & 1
        code, piece = without_rare(code, piece, held.astype(bool))
    merged = []
    for phrases, counts in merged_phrases(code, n, piece, lengths):
        place = places_of(hashes, phrases, places)
        order = np.argsort(place.astype(np.int16) if places < 1 << 15 else place, kind="stable")
        merged.append((np.take(phrases, order, axis=1), counts[order], np.searchsorted(place[order], np.arange(places + 1))))
        del phrases, counts, place, order
    del code, piece
    place = np.flatnonzero(sum(np.diff(bounds) for *_, bounds in merged))
    number = np.zeros(n, np.int32)
    for k in place.tolist():
        slices = [(phrases[:, b[k]:b[k + 1]], counts[b[k]:b[k + 1]]) for phrases, counts, b in merged]
        used = np.zeros(n, bool)
        for phrases, _ in slices:
            used[phrases] = True
        known = np.flatnonzero(used)
        number[known] = np.arange(len(known))
        yield (k, squeezed(b" ".join(spelled[known])), [len(c) for _, c in slices],
               [squeezed(packed(number[p.ravel()])) for p, _ in slices], [squeezed(packed(c)) for _, c in slices])


def received_phrases(sent: pa.Table, lengths: range) -> tuple[pa.Array, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """What came from all texts to one place: the words, and for each length the phrases (a row for each position) and counts.

    Only the phrases of one length are unpacked at a time.
    """
    lists = pc.split_pattern(pa.array([restored(w.as_buffer()) for w in sent.column("words")], pa.binary()), " ")
    starts, table = lists.offsets.to_numpy()[:-1], lists.values.dictionary_encode()
    del lists
    code, sizes = table.indices.to_numpy(), np.array(sent.column("sizes").to_pylist(), np.int64)

    def found():
        for k, length in enumerate(lengths):
            ends = np.cumsum(sizes[:, k])
            phrases, counts = np.empty((length, ends[-1]), np.int32), np.empty(ends[-1], np.int32)
            for start, end, size, numbers, times in zip(starts, ends, sizes[:, k], sent.column("phrases"), sent.column("counts"), strict=True):
                numbers = unpacked(restored(numbers[k].as_buffer()), int(size) * length)
                phrases[:, end - size:end] = code[start + numbers].reshape(length, size)
                counts[end - size:end] = unpacked(restored(times[k].as_buffer()), int(size))
            yield phrases, counts
            del phrases, counts

    return table.dictionary, found()


def phrase_counts(texts: DataFrame, lengths: range, least: int, places: int, frequent: bytes | None = None) -> DataFrame:
    """``grp``, ``size``, ``phrase`` and ``f`` for phrases that occur at least ``least`` times in their group.

    ``texts`` has columns ``grp`` and ``text``.  If single words are counted,
    one more row for each group and place, of size 0 and without a phrase,
    counts them all.
    """
    def blocks(batches):
        waiting: dict[str, list[bytes]] = {}
        held = 0

        def sent():
            for group, parts in waiting.items():
                for place, *columns in sent_phrases(bytes([CUT]).join(parts), group, lengths, places, frequent):
                    yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip((place, group, *columns), kinds, strict=True)], names)

        for batch in batches:
            for group, text in zip(*batch.columns, strict=True):
                waiting.setdefault(group.as_py(), []).append(text.as_py().encode())
                held += len(waiting[group.as_py()][-1])
                if held >= BLOCK_BYTES:
                    yield from sent()
                    waiting, held = {}, 0
        yield from sent()

    def counted(table: pa.Table) -> pa.Table:
        groups, found = table.column("grp").unique().to_pylist(), []
        for group in groups:
            own = table.filter(pc.equal(table.column("grp"), group)) if len(groups) > 1 else table
            words, received = received_phrases(own, lengths)
            for size, (phrases, counts) in zip(lengths, received, strict=True):
                if size == 1:
                    found.append(([group], [0], pa.array([None], pa.string()), [int(counts.sum(dtype=np.int64))]))
                pointers, sums = sorted_phrases(list(phrases), counts, least)
                spelled = pc.binary_join_element_wise(*(words.take(pa.array(column[pointers])) for column in phrases), b" ")
                found.append(([group] * len(sums), [size] * len(sums), spelled.cast(pa.string()), sums))
                del phrases, counts
        schema = pa.schema([("grp", pa.string()), ("size", pa.int32()), ("phrase", pa.string()), ("f", pa.int64())])
        return pa.concat_tables(pa.table(list(map(pa.array, columns, schema.types)), schema) for columns in found)

    names = ["place", "grp", "words", "sizes", "phrases", "counts"]
    kinds = [pa.int64(), pa.string(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.binary()), pa.list_(pa.binary())]
    sent = texts.mapInArrow(blocks, "place bigint, grp string, words binary, sizes array<int>, phrases array<binary>, counts array<binary>")
    return sent.groupBy("place").applyInArrow(counted, "grp string, size int, phrase string, f bigint")


def word_map(words: DataFrame) -> bytes:
    """A bit map of the words in ``phrase``, each with its ``grp``; of one size, however many they are."""
    def run(batches):
        bits = np.zeros(WORD_BITS, bool)
        for batch in batches:
            bits[batch.column(0).to_numpy()] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits).tobytes()], pa.binary())], ["bits"])

    total = np.zeros(WORD_BITS // 8, np.uint8)
    bit = F.crc32(F.concat("grp", "phrase").cast("binary")) % WORD_BITS
    for row in words.select(bit.alias("bit")).mapInArrow(run, "bits binary").toLocalIterator():
        total |= np.frombuffer(row["bits"], np.uint8)
    return total.tobytes()


def _inner_phrases(words: F.Column) -> F.Column:
    """All shorter phrases of two words or more inside a phrase."""
    n = F.size(words)
    of_length = lambda k: F.transform(F.sequence(F.lit(1), n - k + 1), lambda i: F.array_join(F.slice(words, i, k), " "))
    return F.when(n > 2, F.flatten(F.transform(F.sequence(F.lit(2), n - 1), of_length))).otherwise(F.array().cast("array<string>"))


def collocations(df: DataFrame, text_col: str = "text", group_col: str = "lang", longest: int = 3, least: int = 10,
                 covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each group: ``group_col``, rank, phrase, a, l, r, n and score.

    A phrase is a run of 2 to ``longest`` words between punctuation marks and
    line ends that occurs at least ``least`` times in its group (``a``).  It is
    rated at its weakest cut: with ``l`` and ``r`` occurrences of the words
    before and behind it, the score is a * a / (l * r) in millionths, rounded
    down.  Phrases are left out when a longer frequent one that holds them has
    at least ``covered`` per cent of their occurrences.  ``n`` counts the
    group's words.

    Rows without a group form the group ``und``; null and empty texts hold no
    words; repeated rows count as often as they occur; other columns are
    dropped; an empty table gives no rows.
    """
    texts = df.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("grp"), F.col(text_col).alias("text"))
    texts = texts.where(F.octet_length("text") > 0)
    size = texts.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    places = max(1, math.ceil(size / PLACE_BYTES))
    single = stored(phrase_counts(texts, range(1, 2), least, places), "words")
    frequent = word_map(single.where("size = 1"))
    counts = single.unionByName(stored(phrase_counts(texts, range(2, longest + 1), least, places, frequent), "phrases"))
    known = counts.where("size > 0").select("grp", "phrase", "f")
    words = F.split("phrase", " ", -1)
    candidates = counts.where("size > 1").select("grp", "phrase", F.col("f").alias("a"), words.alias("words"))

    holders = candidates.select("grp", F.explode(_inner_phrases(F.col("words"))).alias("phrase"), "a")
    holders = holders.groupBy("grp", "phrase").agg(F.max("a").alias("held"))
    open_ = candidates.join(holders, ["grp", "phrase"], "left").where(F.coalesce(100 * F.col("held") < covered * F.col("a"), F.lit(True)))

    part = lambda start, n: F.array_join(F.slice("words", start, n), " ")
    cuts = open_.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("grp", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("before"),
                       part(F.col("k") + 1, F.size("words") - F.col("k")).alias("behind"))
    side = lambda name, count: known.select("grp", F.col("phrase").alias(name), F.col("f").alias(count))
    cuts = cuts.join(side("before", "l"), ["grp", "before"]).join(side("behind", "r"), ["grp", "behind"])
    wide = lambda c: f"cast({c} as decimal(15,0))"
    score = F.expr(f"(cast(1000000 as decimal(7,0)) * {wide('a')} * {wide('a')}) div ({wide('l')} * {wide('r')})")
    rated = cuts.groupBy("grp", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    totals = counts.where("size = 0").groupBy("grp").agg(F.sum("f").alias("n"))
    # The best of each share of a group first, so that no task ranks a whole group.
    shares = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rated = rated.select("grp", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(shares)).alias("share"))
    best = lambda *within: F.row_number().over(Window.partitionBy(*within).orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = rated.withColumn("rank", best("grp", "share")).where(F.col("rank") <= top).withColumn("rank", best("grp"))
    return ranked.where(F.col("rank") <= top).join(totals, "grp").select(
        F.col("grp").alias(group_col), F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations_job(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in ``documents``."""
    return collocations(read_corpus(spark, base, "documents"))

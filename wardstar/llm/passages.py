"""Removal of passages that repeat across documents, by hashing small units of text.

Every line is a unit, and a long line is cut further at words that the hashes of the
words around them decide. So a passage is cut alike wherever it stands, also in the
middle of a line. Units are normalised (case, punctuation and spacing do not count) and
hashed, digests are grouped over the whole corpus, the earliest occurrence in document
order is kept, and neighbouring units that all stand in earlier places are removed as one
passage if they have enough words. Each removal carries its offsets in the original text.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.llm.tables import free_name, joined_by_key, stored

#: Neighbouring repeated units with this many words are a passage.
MIN_WORDS = 25
#: A line is cut after a word whose hash is the smallest among so many on either side.
REACH = 4

#: Bytes of a text that are hashed at once.
_BLOCK = 1 << 20
_UNIT = "digest: long, start_char: long, end_char: long, n_words: long, text_words: long"
# Byte table: lower-case letters, digits and all bytes beyond ASCII count, the rest is blank.
_FOLD = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 0 for b in range(256)], np.uint64)
_BASE = 0x9E3779B97F4A7C15
_WHOLE = np.uint64(0xD6E8FEB86659FD93)


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2 ** bits`` powers of an odd number and of its inverse, modulo 2 ** 64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def _sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A mixed 64-bit hash of each slice ``values[start:end]``, whatever stands around it."""
    power, inverse = _powers(len(values).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * power[: len(values)], dtype=np.uint64)])
    h = (sums[ends] - sums[starts]) * inverse[starts]
    for shift in (30, 27, 31):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _words(text: bytes) -> tuple[np.ndarray, ...]:
    """Hash, first and end offset (code points) and line of each word of a UTF-8 text."""
    parts, at, chars, line = [], 0, 0, 0
    while at < len(text):
        until = text.find(b" ", at + _BLOCK) % (len(text) + 1)
        raw = np.frombuffer(text, np.uint8, until - at, at)
        folded = _FOLD[raw]
        edges = np.flatnonzero(np.diff(folded != 0, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        places = chars + np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        lines = line + np.cumsum(raw == ord("\n"))
        parts.append((_sequence_hashes(folded, starts, ends), places[starts], places[ends], lines[starts]))
        at, chars, line = until, places[-1], lines[-1]
    return tuple(np.concatenate(column) for column in zip(*parts)) if parts else (np.zeros(0, np.uint64),) * 4


def units_of(text: bytes, min_words: int = MIN_WORDS, reach: int = REACH) -> np.ndarray:
    """The units of a UTF-8 text, one column each: digest, first and end offset (code
    points), number of words, and number of words in the text.

    A text of fewer than ``min_words`` words is one unit, which only equals another whole text.
    """
    words, starts, ends, lines = _words(text)
    n = len(words)
    if n == 0:
        return np.zeros((5, 0), np.int64)
    cut = np.zeros(n, bool)
    if n >= min_words:
        cut[:] = True
        for k in range(1, min(reach, n - 1) + 1):
            cut[k:] &= words[k:] < words[:-k]
            cut[:-k] &= words[:-k] <= words[k:]
        cut[:-1] |= lines[1:] > lines[:-1]
    cut[-1] = True
    last = np.flatnonzero(cut)
    first = np.concatenate([[0], last[:-1] + 1])
    digests = _sequence_hashes(words, first, last + 1)
    if n < min_words:
        digests ^= _WHOLE
    return np.stack([digests.view(np.int64), starts[first], ends[last], last - first + 1, np.full(len(last), n)])


def unit_digests(text: Column, min_words: int = MIN_WORDS) -> Column:
    """The units of each text in order, as structs of what ``units_of`` gives."""

    @F.arrow_udf(f"array<struct<{_UNIT}>>")
    def of(texts: pa.Array) -> pa.Array:
        found = [units_of(text or b"", min_words) for text in texts.cast(pa.binary()).to_pylist()]
        ends = np.cumsum([0, *(units.shape[1] for units in found)], dtype=np.int32)
        columns = np.concatenate([np.zeros((5, 0), np.int64), *found], axis=1)
        names = [field.split(":")[0] for field in _UNIT.split(", ")]
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(c) for c in columns], names))

    return of(text)


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """One row per passage to remove: ``doc_id``, ``text_hash``, ``start_char``,
    ``end_char``, ``n_words``, and where the kept copy of its first unit stands:
    ``kept_doc_id`` and ``kept_start_char``.

    A passage has ``min_words`` words or more, each of them in a unit that stands in an
    earlier place too. A shorter text goes only if it repeats an earlier text as a whole.

    Documents rank by id (nulls last), then by ``text_hash``, which also tells
    rows with a repeated id apart; rows that repeat both count as one document.
    Null texts and texts without words have no passages.
    """
    units = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.xxhash64(text_col).alias("text_hash"),
            F.posexplode(unit_digests(F.col(text_col), min_words)).alias("unit", "x"),
        ).select("doc_id", "text_hash", "unit", "x.*"),
        "unit-digests",
        "zstd",
    )
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash", "start_char")
    first = units.groupBy("digest").agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1")
    later = joined_by_key(units, first, "digest", "n").where(place != F.col("kept"))
    # Repeated rows lie together once dealt by document.
    once = later.repartition("doc_id", "text_hash").dropDuplicates(["doc_id", "text_hash", "unit"])
    run = F.col("unit") - F.row_number().over(Window.partitionBy("doc_id", "text_hash").orderBy("unit"))
    return (
        once.withColumn("run", run)
        .groupBy("doc_id", "text_hash", "text_words", "run")
        .agg(
            F.min("start_char").alias("start_char"),
            F.max("end_char").alias("end_char"),
            F.sum("n_words").alias("n_words"),
            F.min_by("kept", "unit").alias("kept"),
        )
        .where(F.col("n_words") >= F.least(F.lit(min_words), "text_words"))
        .select(
            "doc_id",
            "text_hash",
            "start_char",
            "end_char",
            "n_words",
            F.col("kept.doc_id").alias("kept_doc_id"),
            F.col("kept.start_char").alias("kept_start_char"),
        )
    )


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings: int) -> DataFrame:
    """``docs`` with the repeated passages cut out of their texts.

    No row is dropped: a text that repeats earlier ones as a whole keeps only what
    stands outside its words.
    """
    cut_id, cut_hash, cuts, text_hash = (free_name(docs, c) for c in ("cut_id", "cut_hash", "cuts", "text_hash"))
    spans = (
        repeated_passages(docs, id_col, text_col, **settings)
        .groupBy(F.col("doc_id").alias(cut_id), F.col("text_hash").alias(cut_hash))
        .agg(F.sort_array(F.collect_set(F.struct("start_char", "end_char"))).alias(cuts))
    )

    @F.arrow_udf("string")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, cut in zip(texts.to_pylist(), spans.to_pylist()):
            kept, at = [], 0
            for span in cut or ():
                kept.append(text[at : span["start_char"]])
                at = span["end_char"]
            out.append(text if not cut else "".join([*kept, text[at:]]))
        return pa.array(out, pa.string())

    same = F.col(id_col).eqNullSafe(F.col(cut_id)) & (F.col(text_hash) == F.col(cut_hash))
    joined = docs.withColumn(text_hash, F.xxhash64(text_col)).join(spans, same, "left")
    return joined.withColumn(text_col, without(F.col(text_col), F.col(cuts))).select(*docs.columns)

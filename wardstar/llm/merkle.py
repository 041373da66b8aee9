"""Document fingerprints from a Merkle tree over sections and paragraphs.

A text splits into sections at blank lines, a section into paragraphs at line
breaks. A paragraph's digest covers its text, a section's digest its
paragraphs, and the root the sections, so equal roots mean equal texts. Two
trees are compared from the root down: only sections whose digests differ are
opened, and their differing paragraphs locate an edit. The fingerprint also lists
short digests of small pieces, which tell how large a part an edit left
alone. Everything is built-in functions on each row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Code points per piece.
PIECE = 32
_ID_RANGES_PER_PARTITION = 4


def tree(text: Column, piece: int = PIECE) -> Column:
    """Struct of ``root`` (128 bits as hex) and ``pieces`` (24-bit digests)."""

    def section(s: Column) -> Column:
        return F.md5(F.array_join(F.transform(F.split(s, "\n"), lambda p: F.md5(p)), ""))

    root = F.md5(F.array_join(F.transform(F.split(text, "\n\n"), section), ""))
    pieces = F.regexp_extract_all(text, F.lit(f"[^\\n]{{1,{piece}}}"), F.lit(0))
    short = F.transform(pieces, lambda p: F.xxhash64(p).bitwiseAND(F.lit(0xFFFFFF)).cast("int"))
    return F.struct(root.alias("root"), short.alias("pieces"))


def branches(text: Column) -> Column:
    """The sections under a tree's root: an array of their ``digest`` and the digests of
    their ``paragraphs``."""

    def section(s: Column) -> Column:
        return _let(
            F.transform(F.split(s, "\n"), lambda p: F.md5(p)),
            lambda paragraphs: F.struct(F.md5(F.array_join(paragraphs, "")).alias("digest"), paragraphs.alias("paragraphs")),
        )

    return F.transform(F.split(text, "\n\n"), section)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def fingerprint(node: Column) -> Column:
    """A tree as text: the root, a colon, and six hex digits for each piece."""
    return F.concat(
        node["root"], F.lit(":"), F.array_join(F.transform(node["pieces"], lambda p: F.lower(F.lpad(F.hex(p), 6, "0"))), "")
    )


def _differing(a: Column, b: Column) -> Column:
    """The branches of ``a`` that ``b`` lacks, apart from those that both begin or end with."""

    def shared(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x["digest"], y["digest"], lambda p, q: p.eqNullSafe(q)), F.lit(False))
        return F.when(differs > 0, differs - 1).otherwise(F.size(x)).cast("int")

    def between(head: Column) -> Column:
        tail = F.least(shared(F.reverse(a), F.reverse(b)), F.size(a) - head, F.size(b) - head)
        return _let(tail, lambda t: F.filter(
            F.slice(a, head + 1, F.size(a) - head - t),
            lambda x: ~F.array_contains(F.slice(b, head + 1, F.size(b) - head - t)["digest"], x["digest"]),
        ))

    return _let(shared(a, b), between)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Where the text with the :func:`branches` ``a`` differs from that with ``b``: an
    array of ``section`` and ``paragraph`` numbers, from zero.

    Paragraphs that ``b`` alone has show when the two are swapped. A
    paragraph that moved within the changed part does not count as changed.
    """

    def numbered(node: Column) -> Column:
        return F.transform(node, lambda s, i: F.struct(i.alias("section"), s["digest"].alias("digest"), s["paragraphs"].alias("paragraphs")))

    def paragraphs(sections: Column) -> Column:
        return F.flatten(F.transform(sections, lambda s: F.transform(
            s["paragraphs"], lambda p, i: F.struct(s["section"].alias("section"), i.alias("paragraph"), p.alias("digest")))))

    found = _let(
        F.struct(numbered(a).alias("a"), numbered(b).alias("b")),
        lambda s: _let(
            F.struct(paragraphs(_differing(s["a"], s["b"])).alias("a"), paragraphs(_differing(s["b"], s["a"])).alias("b")),
            lambda p: _differing(p["a"], p["b"]),
        ),
    )
    return F.transform(found, lambda p: F.struct(p["section"], p["paragraph"]))


def likeness(a: Column, b: Column) -> Column:
    """How much two trees have in common, 0 to 1: the share of pieces that are
    equal in place or, if larger, of different pieces that occur in both."""
    in_place = F.size(F.filter(F.zip_with(a["pieces"], b["pieces"], lambda x, y: x == y), lambda s: s))
    most = F.greatest(F.size(a["pieces"]), F.size(b["pieces"]), F.lit(1))
    anywhere = F.size(F.array_intersect(a["pieces"], b["pieces"]))
    kinds = F.greatest(F.size(F.array_distinct(a["pieces"])), F.size(F.array_distinct(b["pieces"])), F.lit(1))
    return F.when(a["root"] == b["root"], 1.0).otherwise(F.greatest(in_place / most, anywhere / kinds))


def with_next(docs: DataFrame, id_col: str, value: str, next_col: str) -> DataFrame:
    """Adds the struct ``value`` of the row with the next larger id as ``next_col``.

    The last row's next is the first; rows without an id have none. Equal ids
    follow each other by hash of their value. Ids are cut into ranges that start at an
    existing id, and each range also gets the first row of the one after it,
    so one shuffle finds all neighbours without ordering the table as a whole.
    """
    ranges = _ID_RANGES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = docs.agg(
        F.min(id_col).alias("least"), F.percentile_approx(id_col, [i / ranges for i in range(1, ranges)]).alias("cuts")
    ).first()
    starts = sorted({ends["least"], *(ends["cuts"] or [])} - {None})
    bounds = F.array(*(F.lit(s).cast("long") for s in starts))
    key, last = F.col(id_col), len(starts)
    own = F.size(F.filter(bounds, lambda s: s <= key))
    # The row at a range's start is also a guest behind the range before.
    before = F.when(F.array_contains(bounds, key), F.when(own == 1, last).otherwise(own - 1))
    places = F.array_compact(
        F.array(F.struct(own.alias("range"), F.lit(0).alias("guest")), F.when(before.isNotNull(), F.struct(before.alias("range"), F.lit(1).alias("guest"))))
    )
    follow = Window.partitionBy("__place.range").orderBy("__place.guest", id_col, F.xxhash64(value))
    ordered = (
        docs.where(key.isNotNull())
        .withColumn("__place", F.explode(places))
        .withColumn(next_col, F.lead(value).over(follow))
        .where("__place.guest = 0")
        .drop("__place")
    )
    kind = docs.schema[value].dataType
    return ordered.unionByName(docs.where(key.isNull()).withColumn(next_col, F.lit(None).cast(kind)))


def edit_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts before and after an edit, and their likeness.

    The edit replaces the last quarter of a text by as much of the next
    document's beginning. Null texts count as empty. A document without an id
    has no next one: its last quarter is cut off, and ``near_next`` is 0.
    Rows that repeat are each reported.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    shown = with_next(
        docs.select(F.col(id_col).alias("doc_id"), F.struct(text.alias("text"), tree(text).alias("tree")).alias("own")),
        "doc_id",
        "own",
        "next",
    )
    length = F.length("own.text")
    quarter = F.floor(length / 4).cast("int")
    head = F.substring(F.col("own.text"), F.lit(1), length - quarter)
    tail = F.substring(F.coalesce(F.col("next.text"), F.lit("")), F.lit(1), quarter)
    edited = shown.select(
        "doc_id", length.cast("long").alias("n_chars"), F.col("own.tree").alias("tree"), F.col("next.tree").alias("next"),
        F.concat(head, tail).alias("edited"),
    )
    return edited.withColumn("edited_tree", tree(F.col("edited"))).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("tree")).alias("fingerprint"),
        fingerprint(F.col("edited_tree")).alias("edited_fingerprint"),
        likeness(F.col("tree"), F.col("edited_tree")).alias("near_edited"),
        F.coalesce(likeness(F.col("tree"), F.col("next")), F.lit(0.0)).alias("near_next"),
    )

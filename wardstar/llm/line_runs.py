"""Removal of repeated line runs with a suffix array over line ids.

Each document is a sequence of line ids. Prefix doubling sorts the suffixes of
all sequences by their first lines: the ranks of two neighbouring prefixes of
``n`` lines give the rank of a prefix of ``2 n`` lines. Suffixes that share
their first ``min_lines`` lines are an interval of that suffix array whose
longest common prefix is at least ``min_lines``, which shows as one common
rank. Shorter prefixes count as well if they hold a whole passage of
``min_words`` words or are a whole document. The first copy in document order stays, and lines covered by
later copies go; overlapping prefixes join up to the maximal repeated runs.

All steps are joins and aggregations. A rank is the number of suffixes sorted
before, so ranges of ranks are ranges of equal work, and a line that makes up
much of the corpus is one pre-aggregated class rather than one task. Suffixes
whose prefix occurs once leave the computation at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.llm.mixing import word_count
from wardstar.llm.tables import free_name, joined_by_key, stored

MIN_LINES = 3
#: Fewer lines are a passage too if they have this many words.
MIN_WORDS = 50
_RANGES = 1024
_DOC = ["doc", "text_hash"]
_LAST_ID = (1 << 63) - 1


def _before(n: str, order: list[str], within: list[str]) -> Column:
    """Sum of ``n`` over the rows ordered before, inside groups of ``within``."""
    window = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(n).over(window), F.lit(0))


def _line_ranks(lines: DataFrame) -> DataFrame:
    """Ranks of the lines that occur more than once, in the order of their digests."""
    classes = (
        lines.groupBy("digest")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
        .withColumn("range", F.conv(F.substring("digest", 1, 3), 16, 10).cast("int"))
    )
    starts = classes.groupBy("range").agg(F.sum("n").alias("n")).select("range", _before("n", ["range"], []).alias("start"))
    return classes.join(starts, "range").select(
        "digest", (F.col("start") + _before("n", ["digest"], ["range"]) + 1).alias("rank")
    )


def _longer(ranked: DataFrame, step: int, width: int) -> DataFrame:
    """Suffixes with repeated prefixes, ranked by a prefix ``step`` lines longer."""
    following = ranked.select(*_DOC, (F.col("pos") - step).alias("pos"), F.col("rank").alias("next"), F.col("words").alias("more"))
    pairs = ranked.join(following, [*_DOC, "pos"]).withColumn("range", F.floor(F.col("next") / width))
    # A class of equal prefixes starts at its rank; its parts follow by their next rank.
    classes = pairs.groupBy("rank", "range", "next").agg(F.count("*").alias("n"))
    ranges = (
        classes.groupBy("rank", "range")
        .agg(F.sum("n").alias("n"))
        .select("rank", "range", _before("n", ["range"], ["rank"]).alias("start"))
    )
    new = (
        classes.withColumn("within", _before("n", ["next"], ["rank", "range"]))
        .where("n > 1")
        .join(ranges, ["rank", "range"])
        .select("rank", "next", (F.col("rank") + F.col("start") + F.col("within")).alias("new"))
    )
    return pairs.join(new, ["rank", "next"]).select(*_DOC, "pos", "line", "n_lines", (F.col("words") + F.col("more")).alias("words"), F.col("new").alias("rank"))


def _later_copies(ranked: DataFrame, length: int) -> DataFrame:
    """Positions of the lines in all but the first copy of each prefix of ``length`` lines.

    Where a later copy overlaps the first one, the first stays whole.
    """
    first = ranked.groupBy("rank").agg(F.min(F.struct(*_DOC, "pos")).alias("first"), F.count("*").alias("n")).where("n > 1")
    same = (F.col("doc") == F.col("first.doc")) & (F.col("text_hash") == F.col("first.text_hash"))
    start = F.when(same, F.greatest("pos", F.col("first.pos") + length)).otherwise(F.col("pos"))
    return (
        joined_by_key(ranked, first, "rank", "n")
        .where(F.col("first").isNotNull() & (~same | (F.col("pos") > F.col("first.pos"))))
        .select(*_DOC, F.explode(F.sequence(start, F.col("pos") + length - 1)).alias("pos"))
    )


def repeated_runs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """One row per run of lines to delete: ``doc`` (the id, the largest long for
    null), ``text_hash``, and its ``first`` and ``last`` line, from zero.

    A run has ``min_lines`` lines, or ``min_words`` words in 1, 2, 4, ... lines. A
    document of fewer lines (1, 2, 4, ...) goes if an earlier one has just the same lines.

    Lines compare without their leading and trailing blanks; blank lines do not
    count, and inside a deleted run they go with it. The first copy of a run
    (smallest id, nulls last) stays, but for shorter runs in it that stand in
    an earlier place; so every deleted line has an earlier copy that stays.
    Rows that repeat both id and text count as one document.
    """
    split = F.transform(F.split(text_col, "\n"), lambda x, i: F.struct(i.alias("line"), F.trim(x).alias("text")))
    filled = F.filter(split, lambda x: x["text"] != "")
    lines = stored(
        docs.select(
            F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)).alias("doc"),
            F.xxhash64(text_col).alias("text_hash"),
            filled.alias("lines"),
        )
        .select(*_DOC, F.size("lines").alias("n_lines"), F.posexplode("lines").alias("pos", "x"))
        .select(*_DOC, "pos", "x.line", "n_lines", F.md5("x.text").alias("digest"), word_count(F.col("x.text")).alias("words")),
        "lines",
    )
    repeated = lines.join(_line_ranks(lines), "digest").select(*_DOC, "pos", "line", "n_lines", "words", "rank")
    ranked = lines_ranked = stored(repeated.dropDuplicates([*_DOC, "pos"]), "suffixes")
    width = 1 + ranked.count() // _RANGES
    length = 1
    covered = []
    while length < min_lines:
        # Equal prefixes have equal words, so short ones only meet as whole documents.
        whole = (F.col("pos") == 0) & (F.col("n_lines") == length)
        covered.append(_later_copies(ranked.where((F.col("words") >= min_words) | whole), length))
        step = min(length, min_lines - length)
        ranked = stored(_longer(ranked, step, width), "suffixes")
        length += step
    covered.append(_later_copies(ranked, length))

    run = F.col("pos") - F.row_number().over(Window.partitionBy(*_DOC).orderBy("pos"))
    return (
        reduce(DataFrame.union, covered)
        .distinct()
        .join(lines_ranked.select(*_DOC, "pos", "line"), [*_DOC, "pos"])
        .withColumn("run", run)
        .groupBy(*_DOC, "run")
        .agg(F.min("line").alias("first"), F.max("line").alias("last"))
        .drop("run")
    )


def remove_repeated_runs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    removed_col: str | None = None,
) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from the texts.

    No row is dropped: a document that consists of later copies only ends up
    with an empty text. ``removed_col`` adds the number of lines deleted.
    """
    text_hash, found_doc, found_hash, found_runs = (free_name(docs, n) for n in ("text_hash", "found_doc", "found_hash", "runs"))
    runs = (
        repeated_runs(docs, id_col, text_col, min_lines, min_words)
        .groupBy(F.col("doc").alias(found_doc), F.col("text_hash").alias(found_hash))
        .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias(found_runs))
    )
    hashed = docs.withColumn(text_hash, F.xxhash64(text_col))
    own = F.coalesce(hashed[id_col].cast("long"), F.lit(_LAST_ID))
    joined = hashed.join(runs, (own == runs[found_doc]) & (hashed[text_hash] == runs[found_hash]), "left")
    text, found = F.col(text_col), F.col(found_runs)
    lines = F.split(text, "\n")
    # What is left are the slices between the runs.
    after = F.concat(F.array(F.lit(0)), F.transform(found, lambda r: r["last"] + 1))
    until = F.concat(F.transform(found, lambda r: r["first"]), F.array(F.size(lines)))
    left = F.flatten(
        F.transform(F.arrays_zip(after.alias("a"), until.alias("b")), lambda k: F.slice(lines, k["a"] + 1, k["b"] - k["a"]))
    )
    removed = F.aggregate(found, F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    extra = [F.coalesce(removed, F.lit(0)).alias(removed_col)] if removed_col else []
    cleaned = F.when(found.isNull(), text).otherwise(F.array_join(left, "\n")).alias(text_col)
    return joined.select(*(cleaned if c == text_col else F.col(c) for c in docs.columns), *extra)

"""Detection of periodic runs: stretches of words that repeat with a fixed lag.

A text is read once. For every word, its earlier occurrences name the lags at which the
text repeats right now; a lag that was active at the word before goes on, any other
starts, and one that stops has its run reported at once if it is long enough. Only
occurrences after the same few words can belong to a reportable run, so the others are
never looked at, and a text that repeats nothing costs one pass over its words. A text
made of very few different words, such as a table of zeros and ones, has nearly every lag
active all the time; there the same matches are counted lag by lag.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm.tables import free_name

#: Words in the shortest run.
MIN_LENGTH = 12
#: Active lags per word, on average, from which on comparing lag by lag is faster.
STEPS_PER_WORD = 50

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class _Runs(dict):
    """Smallest period by (start, length) of the stretches that are long enough."""

    def __init__(self, min_length: int):
        super().__init__()
        self.min_length = min_length

    def add(self, lag: int, first: int, end: int) -> None:
        """The words from ``first`` up to ``end`` equal those ``lag`` words before them."""
        run = first - lag, end - first + lag
        if run[1] >= max(self.min_length, 2 * lag):
            self[run] = min(lag, self.get(run, lag))


def _read_once(words: list[bytes], runs: _Runs) -> bool:
    """Adds all runs in one pass, or gives up where the same words occur too often for that."""
    # A run matches itself, one period back, over at least half of min_length words.
    width = (runs.min_length + 1) // 2
    places = list(zip(*(words[k:] for k in range(width))))
    if len(set(places)) == len(places):
        return True
    latest: dict[tuple, int] = {}
    before: list[int] = []  # the last earlier place of the same words, or -1
    active: dict[int, int] = {}  # lag -> first place that matches so far back
    steps = STEPS_PER_WORD * len(words)
    for i, place in enumerate(places):
        j = latest.get(place, -1)
        latest[place] = i
        before.append(j)
        if j < 0 and not active:
            continue
        now = {}
        while j >= 0:
            lag = i - j
            now[lag] = first = active.get(lag, i)
            if first < i and j == before[i]:
                # Inside a run of this period, the places further back only repeat it.
                j = first - lag + (i - first) % lag
            j = before[j]
        for lag, first in active.items():
            if lag not in now:
                runs.add(lag, first, i + width - 1)
        active = now
        steps -= len(now)
        if steps < 0:
            return False
    for lag, first in active.items():
        runs.add(lag, first, len(words))
    return True


def _lag_by_lag(words: list[bytes], runs: _Runs) -> None:
    """Adds all runs by comparing the text with itself at every lag."""
    number: dict[bytes, int] = {}
    codes = np.array([number.setdefault(w, len(number)) for w in words], np.int32)
    for lag in range(1, len(words) // 2 + 1):
        same = codes[lag:] == codes[:-lag]
        if np.count_nonzero(same) >= max(lag, runs.min_length - lag):
            edges = np.flatnonzero(np.diff(same, prepend=False, append=False)) + lag
            for first, end in edges.reshape(-1, 2).tolist():
                runs.add(lag, first, end)


def periodic_runs(words: list[bytes], min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """All runs of ``words`` as (start, length, period), ordered by start and period.

    A run has at least ``min_length`` words and two whole periods, its period is the
    smallest it repeats with, and no word next to it continues that period.
    """
    runs = _Runs(min_length)
    if not _read_once(words, runs):
        _lag_by_lag(words, runs)
    return sorted(((start, length, period) for (start, length), period in runs.items()), key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` without those that any run contains after its first period."""
    kept, at = [], 0
    for first, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:first]
        at = max(at, end)
    return kept + words[at:]


def run_report(text: Column, min_length: int = MIN_LENGTH) -> Column:
    """Struct of ``runs`` (``start``, ``length`` and ``period`` in words, from zero) and
    ``collapsed``, the words joined by one space, with every run cut down to one period.

    Words stand between ASCII white space; a null or empty text has none.
    """

    @F.arrow_udf("struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def of(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for text in texts.cast(pa.binary()).to_pylist():
            words = (text or b"").split()
            found = periodic_runs(words, min_length)
            runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
            collapsed.append(b" ".join(without_repeats(words, found)))
        return pa.StructArray.from_arrays(
            [pa.array(runs, pa.list_(_RUN)), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"]
        )

    # Evaluated once per row even where several of its fields are read.
    return of.asNondeterministic()(text)


def collapse_runs(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs`` with periodic runs cut down to their first period.

    Texts with a run have their words joined by one space; all other texts, nulls and
    repeated rows included, and all other columns stay as they are.
    """
    report = free_name(docs, "run_report")
    marked = docs.withColumn(report, run_report(F.col(text_col), min_length))
    text = F.when(F.size(f"{report}.runs") > 0, F.col(f"{report}.collapsed")).otherwise(F.col(text_col))
    return marked.withColumn(text_col, text).drop(report)


def longest_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """One row per document: ``doc_id``, ``n_runs``, the longest run (``start``, ``length``,
    ``period`` and ``exponent_milli``, thousandths of a period in it; nulls without a run),
    and digests of all runs and of the collapsed text, to compare two versions by.

    Of equally long runs the first one counts, then the one with the smaller period.
    """
    longest = F.array_max(F.transform("found.runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("found.runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (
        docs.select(F.col(id_col).alias("doc_id"), run_report(F.col(text_col), min_length).alias("found"))
        .withColumn("top", longest)
        .select(
            "doc_id",
            F.size("found.runs").cast("long").alias("n_runs"),
            (-F.col("top.col2")).alias("start"),
            F.col("top.length").alias("length"),
            (-F.col("top.col3")).alias("period"),
            F.floor(1000 * F.col("top.length") / -F.col("top.col3")).alias("exponent_milli"),
            F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
            F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
        )
    )

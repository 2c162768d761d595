"""Find stretches of a text that repeat the same few words over and over, and shorten them.

One pass over the words extends diagonals: a diagonal is a lag together with the number of
words in a row that equal the word that lag before. Each word extends the diagonals of its
earlier occurrences, and a diagonal that the next word does not extend has ended and is
reported at once if it is long enough.

Only few of a frequent word's earlier occurrences can belong to a run, so the others are
never visited: of the occurrences that share the last 1, 2, 4, 8 ... words, the nearest one
counts, and only for lags that this many words can prove. Within a run the nearest earlier
occurrence of one whole period lies exactly one period back, so no run is missed. The time for
n words grows with n log n, whatever they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run holds its period at least this often, and at least this many words.
MIN_PERIODS, MIN_WORDS = 4, 6
#: Contexts of several words are compared by a rolling hash modulo this prime.
_PRIME, _BASE = (1 << 61) - 1, 0x1B873593CC9E2D51

RUNS = "array<struct<start: long, length: long, period: long>>"


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``words``, by start, then period."""
    n = len(words)
    longest = n // MIN_PERIODS
    if not longest:
        return []
    levels = (longest - 1).bit_length() + 1
    # By level, the last place of each context of 2**level words; ~place while its longer context is not listed.
    places: list[dict[int, int]] = [{} for _ in range(levels + 1)]
    powers = [pow(_BASE, 1 << level, _PRIME) for level in range(levels + 1)]
    codes: dict[bytes, int] = {}
    sums = [0]
    # By level, the lag and match length of the diagonal that the last word extended.
    active: dict[int, tuple[int, int]] = {}
    runs = []

    def context(end: int, level: int) -> int:
        return (sums[end + 1] - sums[end + 1 - (1 << level)] * powers[level]) % _PRIME

    def finish(level: int) -> None:
        lag, matches = active.pop(level)
        if lag + matches >= max(MIN_PERIODS * lag, MIN_WORDS):
            runs.append((i - matches - lag, matches + lag, lag))

    for i, word in enumerate(words):
        key = codes.setdefault(word, len(codes) + 1)
        sums.append((sums[-1] * _BASE + key) % _PRIME)
        extended = 0
        for level in range(levels):
            known = places[level]
            before = known.get(key)
            known[key] = ~i
            if before is None:
                break
            width = 1 << level
            if before < 0:
                before = ~before
                if before + 1 >= 2 * width:
                    places[level + 1][context(before, level + 1)] = ~before
            lag = i - before
            if lag > longest:
                break
            if width < 2 * lag <= 2 * width:
                now = active.get(level)
                if now and now[0] == lag:
                    active[level] = lag, now[1] + 1
                else:
                    if now:
                        finish(level)
                    active[level] = lag, width
                extended |= width
            if i + 1 < 2 * width or level + 1 == levels:
                break
            known[key] = i
            key = context(i, level + 1)
        if active:
            for level in [k for k in active if not extended >> k & 1]:
                finish(level)
    i = n
    for level in list(active):
        finish(level)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with only the first period of every run left."""
    if not runs:
        return words
    kept = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        kept[start + period : start + length] = bytes(length - period)
    return [word for word, keep in zip(words, kept, strict=True) if keep]


def _scan(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    words = (text or "").encode().split()
    runs = find_runs(words)
    return runs, b" ".join(without_repeats(words, runs)).decode()


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``runs``, ``collapsed``.

    Words are what blanks, tabs, line breaks, vertical tabs and form feeds separate; they are
    numbered from 0 and compared as they are. A run is a longest stretch with one smallest
    period that holds this period four times and six words at least. ``collapsed`` joins the
    words left by single blanks when every run is cut down to its first period. Null, empty
    and blank texts have no runs and an empty ``collapsed``. Repeated rows give equal rows,
    other columns are not passed on, and an empty table gives no rows.
    """
    scan = F.udf(_scan, f"runs {RUNS}, collapsed string", useArrow=True)
    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.runs", "found.collapsed")


def run_summary(docs: DataFrame) -> DataFrame:
    """The number of runs of every row of ``docs``, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period. Without runs
    its columns are null.
    """
    first = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = periodic_runs(docs).withColumn("longest", first)
    length, period = -F.col("longest.less"), F.col("longest.period")
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

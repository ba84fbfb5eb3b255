"""Solved reports whose method codes are most like those of each open report.

Open reports meet the solved ones of their area and offence in one task, or in several if there are many of either. The
task looks up, for each set of codes, which solved reports share how many of them, and gives only the likest. So what
moves between tasks are the reports, never the pairs that share a code.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.analytics import ARREST_STATUS
from blotter.session import ship_package, stored

OPEN_STATUS = "OP"
MATCHES = 3
# About so many open and so many solved reports meet in one task.
BLOCK = 100_000
# Pairs that a task looks at together.
_PAIRS = 2_000_000
_FOUND = "report_id_pk long, match_rank int, solved_report_id long, shared_codes int, similarity double"
_FOUND_SCHEMA = pa.schema(
    [("report_id_pk", pa.int64()), ("match_rank", pa.int32()), ("solved_report_id", pa.int64()), ("shared_codes", pa.int32()), ("similarity", pa.float64())]
)


def method_codes(text: str):
    """Distinct codes between ASCII blanks, in order of their text; none for null."""
    return F.array_sort(F.array_distinct(F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"[ \t\n\x0B\f\r]+"), lambda c: c != "")))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _shared(pairs: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different numbers in ``pairs``, all below ``size``, in order, and how often each occurs."""
    if len(pairs) * 8 > size:
        counts = np.bincount(pairs, minlength=size)
        different = np.flatnonzero(counts)
        return different, counts[different]
    pairs = np.sort(pairs)
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[first], np.diff(first, append=len(pairs))


def likest(opened: pa.Table, solved: pa.Table, matches: int) -> pa.Table:
    """The ``matches`` likest rows of ``solved`` for each row of ``opened``; both have ``dr_no`` and ``codes``, joined by blanks."""
    solved = solved.sort_by("dr_no")
    cases = pc.dictionary_encode(opened["codes"].combine_chunks())
    texts = pa.concat_arrays([cases.dictionary, solved["codes"].combine_chunks()])
    lists = pc.split_pattern(texts, " ")
    codes = pc.dictionary_encode(lists.flatten())
    sizes, code = pc.list_value_length(lists).to_numpy(), codes.indices.to_numpy()
    n, m = len(cases.dictionary), len(solved)
    bounds = np.concatenate([[0], np.cumsum(sizes[:n], dtype=np.int64)])

    # The solved reports of each code, in order of their numbers.
    holders = np.repeat(np.arange(m), sizes[n:])[np.argsort(code[bounds[-1] :], kind="stable")]
    held = np.bincount(code[bounds[-1] :], minlength=len(codes.dictionary))
    starts = np.cumsum(held) - held
    met = np.concatenate([[0], np.cumsum(held[code[: bounds[-1]]])])[bounds]

    found, first = [], 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(met, met[first] + _PAIRS, "right")) - 1)
        last = min(last, first + max(1, 8 * _PAIRS // m))
        asked = code[bounds[first] : bounds[last]]
        case = np.repeat(np.repeat(np.arange(last - first), sizes[first:last]), held[asked])
        pair, shared = _shared(case * m + holders[_ranges(starts[asked], held[asked])], (last - first) * m)
        case, other = pair // m + first, pair % m
        similarity = shared / (sizes[case] + sizes[n + other] - shared)
        for rank in range(1, matches + 1):
            if not len(case):
                break
            begins = np.flatnonzero(np.diff(case, prepend=-1))
            most = np.repeat(np.maximum.reduceat(similarity, begins), np.diff(begins, append=len(case)))
            best = np.flatnonzero(similarity == most)
            best = best[np.diff(case[best], prepend=-1) != 0]
            found.append((case[best], np.full(len(best), rank), other[best], shared[best], similarity[best]))
            left = np.ones(len(case), bool)
            left[best] = False
            case, other, shared, similarity = case[left], other[left], shared[left], similarity[left]
        first = last

    case, rank, other, shared, similarity = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, np.int64)] * 5
    # Every report of a case gets the case's matches.
    order = np.argsort(case, kind="stable")
    number = np.bincount(case, minlength=n)
    of = cases.indices.to_numpy()
    rows = order[_ranges((np.cumsum(number) - number)[of], number[of])]
    report = np.repeat(opened["dr_no"].to_numpy(), number[of])
    return pa.table([report, rank[rows], solved["dr_no"].to_numpy()[other[rows]], shared[rows], similarity[rows]], schema=_FOUND_SCHEMA)


def similar_solved_cases(lines: DataFrame, matches: int = MATCHES) -> DataFrame:
    """For each open report its ``matches`` likest solved ones: ``report_id_pk``, ``match_rank``, ``solved_report_id``, ``shared_codes`` and ``similarity``.

    ``lines`` has one feed line for each report. Both reports have the same area and offence and share a code. Similarity is
    the number of shared codes by that of all codes of the two; equal ones are ranked by report number. Reports without
    codes, area or offence match nothing.
    """
    ship_package(lines.sparkSession)
    case = [F.col("area"), F.col("crm_cd").alias("offence"), F.array_join(method_codes("mocodes"), " ").alias("codes")]
    reports = lines.where(F.col("status").isin(OPEN_STATUS, ARREST_STATUS)).select("dr_no", "status", *case)
    reports = stored(reports.where("codes <> '' and dr_no is not null and area is not null and offence is not null"), "reports")
    is_open = F.col("status") == OPEN_STATUS
    parts = [F.ceil(F.count_if(c) / BLOCK).cast("int").alias(name) for c, name in ((is_open, "open_parts"), (~is_open, "solved_parts"))]
    parts = stored(reports.groupBy("area", "offence").agg(*parts).where("open_parts > 0 and solved_parts > 0"), "parts")

    # Of solved reports with equal codes, only the first few can be among the best.
    first = F.row_number().over(Window.partitionBy("area", "offence", "codes").orderBy("dr_no"))
    solved = reports.where(~is_open).withColumn("n", first).where(F.col("n") <= matches)

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """``rows`` with the part of their own kind that they belong to, once for each part of the other kind."""
        part = F.pmod(F.xxhash64("codes"), F.col(f"{own}_parts")).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)).alias(other)
        return rows.join(parts, ["area", "offence"]).select(part, every, *[F.col(c).alias(c) for c in ("area", "offence", "dr_no", "codes")])

    block = ["area", "offence", "open", "solved"]
    opened, solved = dealt(reports.where(is_open), "open", "solved"), dealt(solved, "solved", "open")
    found = opened.groupBy(*block).cogroup(solved.groupBy(*block)).applyInArrow(_in_block(matches), _FOUND)
    if parts.where("solved_parts > 1").isEmpty():
        return found
    ranked = Window.partitionBy("report_id_pk").orderBy(F.desc("similarity"), "solved_report_id")
    return found.withColumn("match_rank", F.row_number().over(ranked)).where(F.col("match_rank") <= matches)


def _in_block(matches: int):
    def find(opened: pa.Table, solved: pa.Table) -> pa.Table:
        return likest(opened, solved, matches) if len(opened) and len(solved) else _FOUND_SCHEMA.empty_table()

    return find

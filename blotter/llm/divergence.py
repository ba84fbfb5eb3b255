"""How the wording of each source differs from the other sources of its language.

A source's column holds its count of every term of the language. Terms are dealt to tasks by hash. Each task orders its
terms so that equal counts lie together and keeps every column as runs of one count. Two sources are compared run by
run: where a run of either ends, a new piece begins, and what its counts contribute is multiplied by its length.

Shares are whole numbers of billionths, and all arithmetic is exact, so results don't depend on how the work is divided.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.words import LETTERS, words
from blotter.llm.workers import blocks
from blotter.session import ship_package, stored

# A term counts if so many documents of its language hold it.
LEAST_DOCUMENTS = 3
# So many terms are listed for each source.
TOP_TERMS = 200
# About so many counts, terms times sources, are compared by one task at a time.
_CELLS = 1 << 16


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` there and the number of ``documents`` that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1 << 23):
            found = words(batch.column("text"), LETTERS)
            if not len(found.starts):
                continue
            encoded = found.column().dictionary_encode()
            terms = len(encoded.dictionary)
            group = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
            names = [(r["lang"], r["source"]) for r in group.to_pylist()]
            numbers = {name: i for i, name in enumerate(dict.fromkeys(names))}
            of_text = np.array([numbers[name] for name in names])
            text = np.repeat(np.arange(batch.num_rows), found.counts)
            once, repeats = np.unique(text * terms + encoded.indices.to_numpy(), return_counts=True)
            keys, at, documents = np.unique(of_text[once // terms] * terms + once % terms, return_inverse=True, return_counts=True)
            n = np.zeros(len(keys), np.int64)
            np.add.at(n, at, repeats)
            known = list(numbers)
            lang, source = (pa.array([name[i] for name in known]).take(pa.array(keys // terms)) for i in (0, 1))
            term = encoded.dictionary.cast(pa.large_string()).take(pa.array(keys % terms)).cast(pa.string())
            yield pa.RecordBatch.from_arrays([lang, source, term, pa.array(n), pa.array(documents)], ["lang", "source", "term", "n", "documents"])

    found = docs.mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def billionths(count: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(1e9 * (count + 1) / (total + terms)), by long division so that nothing overflows."""
    whole, rest = np.divmod(count + 1, total + terms)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total + terms)
        whole = whole * 1000 + digits
    return whole + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def runs(counts: np.ndarray) -> np.ndarray:
    """Where each run of equal counts starts."""
    return np.flatnonzero(np.diff(counts, prepend=counts[:1] - 1))


def compared_runs(starts: list[np.ndarray], shares: list[np.ndarray], size: int) -> Iterator[tuple[int, int, int]]:
    """Both columns' numbers and their summed differences, for each ordered pair of columns given as runs over ``size`` terms."""
    for a in range(len(starts)):
        for b in range(a):
            pieces = np.union1d(starts[a], starts[b])
            length = np.diff(pieces, append=size)
            p = shares[a][np.searchsorted(starts[a], pieces, "right") - 1]
            q = shares[b][np.searchsorted(starts[b], pieces, "right") - 1]
            yield a, b, int((difference(p, q) * length).sum())
            yield b, a, int((difference(q, p) * length).sum())


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """What sets each source apart within its language: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` holds every other source of the language with the summed difference, part ``term`` the terms that the
    source uses more than the language does, the first ``top_terms`` of them. Ranks start from 1; equal values are ranked
    by item. ``docs`` has text, lang and source; other columns are not looked at. A null in any of them reads as an empty
    text or name. Repeated rows count one by one. Where no term is common enough, all pairs have the value 0.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    same_term = Window.partitionBy("lang", "term")
    counts = term_counts(docs).withColumn("held", F.sum("documents").over(same_term)).withColumn("once", F.min("source").over(same_term) == F.col("source"))
    counts = stored(counts.where(F.col("held") >= least_documents).select("lang", "source", "term", "n", "once"), "terms")

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("once").alias("terms"))
    groups = docs.groupBy("lang", "source").agg(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("terms"))
    groups = stored(groups.union(totals).groupBy("lang", "source").agg(F.sum("total").alias("total"), F.sum("terms").alias("terms")), "sources")
    share = F.ceil(F.sum("terms") * F.count("*") / _CELLS)
    langs = stored(groups.groupBy("lang").agg(F.sum("terms").alias("all_terms"), F.greatest(share, F.lit(1)).alias("shares")), "languages")

    def compare(key: tuple, terms: pa.Table, sources: pa.Table) -> pa.Table:
        names, totals, kept = sources["source"].to_pylist(), sources["total"].to_pylist(), sources["all_terms"][0].as_py() if sources.num_rows else 0
        column = {name: i for i, name in enumerate(names)}
        texts = sorted(set(terms["term"].to_pylist()), key=str.encode)
        row = {text: i for i, text in enumerate(texts)}
        table = np.zeros((len(names), len(texts)), np.int64)
        table[[column[s] for s in terms["source"].to_pylist()], [row[t] for t in terms["term"].to_pylist()]] = terms["n"].to_numpy()
        found = []
        if texts:
            q = billionths(table.sum(axis=0), sum(totals), kept)
            for name, total, counts in zip(names, totals, table):
                p = billionths(counts, total, kept)
                more = np.flatnonzero((counts > 0) & (p > q))
                value = difference(p[more], q[more])
                first = np.argsort(-value, kind="stable")[:top_terms]
                found += [(name, "term", texts[i], v) for i, v in zip(more[first].tolist(), value[first].tolist())]
            # The columns with the fewest different counts come first, so that their runs are longest.
            by_kinds = sorted(range(len(names)), key=lambda i: -len(np.unique(table[i])))
            table = table[:, np.lexsort(table[by_kinds])]
        starts = [runs(counts) for counts in table]
        shares = [billionths(counts[at], total, kept) if texts else counts for counts, at, total in zip(table, starts, totals)]
        found += [(names[a], "pair", names[b], value) for a, b, value in compared_runs(starts, shares, len(texts))]
        columns = list(zip(*found)) or [()] * 4
        arrays = [pa.array([key[0].as_py()] * len(found), pa.string()), *[pa.array(c, pa.string()) for c in columns[:3]], pa.array(columns[3], pa.int64())]
        return pa.table(arrays, ["lang", "source", "part", "item", "value"])

    dealt = counts.join(langs, "lang").select("lang", F.pmod(F.xxhash64("term"), "shares").alias("share"), "source", "term", "n")
    everywhere = groups.join(langs, "lang").select("lang", F.explode(F.expr("sequence(0L, shares - 1)")).alias("share"), "source", "total", "all_terms")
    compared = dealt.groupBy("lang", "share").cogroup(everywhere.groupBy("lang", "share")).applyInArrow(compare, "lang string, source string, part string, item string, value long")
    summed = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top_terms))

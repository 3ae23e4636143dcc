"""How the word use of every source differs from other sources of its language.

Tasks fold whole documents into stripes: per language and term, the number of
documents with the term and its occurrences by source.  Stripes are handed on
when a task holds too many, merged by term, and turned into divergences as they
are; no (document, term) rows exist at any point.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.batches import Scratch, text_slices
from quarry.operators.relational import top_k
from quarry.sources.tables import table_path

#: Counts that a task holds before it hands its stripes on; about 100 MB.
HELD_COUNTS = 600_000
#: Sources whose sums against all others one task adds up at a time.
SOURCE_BLOCK = 256

# Maps A-Z to a-z and every other ASCII character that is no letter to a space.
_LETTERS = bytes(b if chr(b).islower() or b > 127 else b + 32 if chr(b).isupper() else 32 for b in range(256))

STRIPE = "lang string, term string, counts array<struct<source: string, n: long>>"


def _stripes(lang: str, documents: Counter, sources: dict[str, Counter]) -> pa.RecordBatch:
    """One row per term of a language; the entry without a source counts documents."""
    place = dict(zip(documents, range(len(documents))))
    counters = [documents, *sources.values()]
    terms = np.concatenate([np.fromiter(map(place.__getitem__, c), np.int64, len(c)) for c in counters])
    uses = np.concatenate([np.fromiter(c.values(), np.int64, len(c)) for c in counters])
    source = np.repeat(np.arange(len(counters)), [len(c) for c in counters])
    order = np.argsort(terms, kind="stable")
    entries = pa.StructArray.from_arrays(
        [pa.array([None, *sources], pa.string()).take(pa.array(source[order])), pa.array(uses[order])], names=["source", "n"])
    borders = np.searchsorted(terms[order], np.arange(len(documents) + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(documents), pa.string()), pa.array([*documents], pa.binary()).cast(pa.string()),
         pa.ListArray.from_arrays(pa.array(borders), entries)], names=["lang", "term", "counts"])


def _fold(batches, held_counts: int):
    """Whole documents to stripes; columns are lang, source and text, without nulls."""
    documents, sources = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))

    def handed_on():
        for lang in documents:
            yield _stripes(lang, documents[lang], sources[lang])
        documents.clear()
        sources.clear()

    for batch in batches:
        for part in text_slices(batch, 2):
            for lang, source, text in zip(part[0].to_pylist(), part[1].to_pylist(), part[2].cast(pa.binary()).to_pylist()):
                terms = text.translate(_LETTERS).split()
                sources[lang][source].update(terms)
                documents[lang].update(set(terms))
            if sum(len(c) for own in sources.values() for c in own.values()) > held_counts:
                yield from handed_on()
    yield from handed_on()


def merged_stripes(docs: DataFrame, sources: DataFrame, held_counts: int = HELD_COUNTS) -> DataFrame:
    """Per language and term: ``documents`` with it, and ``counts`` of its uses by source.

    ``sources`` numbers the sources of each language.  Stripes of a term meet after
    one shuffle; entries are then added up by source.
    """
    return (docs.mapInArrow(lambda stream: _fold(stream, held_counts), STRIPE).repartition("lang", "term")
            .select("lang", "term", F.inline("counts"))
            .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
            .join(sources.select("lang", "source", "i"), ["lang", "source"], "left")
            .groupBy("lang", "term").agg(
                F.max(F.when(F.col("source").isNull(), F.col("n"))).alias("documents"),
                F.collect_list(F.when(F.col("i").isNotNull(), F.struct("i", "n"))).alias("counts")))


def smoothed_share(uses: np.ndarray, total: np.ndarray) -> np.ndarray:
    """One more than ``uses + 1`` of ``total`` in parts per billion, rounded down.

    Three digits at a time, so that no product overflows for totals below 9e15.
    """
    share, rest = 0, uses + 1
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // total, rest % total
    return 1 + share


PARTS = "lang string, i long, j long, term string, value long"


def _divergences(batches, block: int, top_terms: int):
    """Merged stripes to divergences: terms from their language, and sums between sources.

    Columns are lang, term, counts, totals (by source) and low: each row stands for the
    sources from ``low`` on, ``block`` at most.  Sums are added up over all batches.
    """
    sums: dict[tuple[str, int], np.ndarray] = {}

    def rows(lang, i, j, terms, values):
        same = pa.array([lang] * len(values), pa.string())
        return pa.RecordBatch.from_arrays(
            [same, pa.array(i, pa.int64()), j, terms, pa.array(values)], names=["lang", "i", "j", "term", "value"])

    def handed_on():
        for (lang, low), own in sums.items():
            i, j = np.indices(own.shape)
            yield rows(lang, i.ravel() + low, pa.array(j.ravel()), pa.nulls(own.size, pa.string()), own.ravel())
        sums.clear()

    for batch in batches:
        keys = [*zip(batch.column("lang").to_pylist(), batch.column("low").to_pylist())]
        for lang, low in dict.fromkeys(keys):
            chosen = np.array([i for i, key in enumerate(keys) if key == (lang, low)])
            totals = np.array(batch.column("totals")[chosen[0]].as_py(), np.int64)
            width = len(totals)
            for part in np.array_split(chosen, -(-len(chosen) * width // (1 << 18))):
                own = batch.take(pa.array(part))
                entries = own.column("counts")
                uses = np.zeros((len(part), width), np.int64)
                row = np.repeat(np.arange(len(part)), entries.value_lengths().to_numpy())
                uses[row, entries.flatten().field("i").to_numpy()] = entries.flatten().field("n").to_numpy()
                shares = smoothed_share(uses, totals)
                q = smoothed_share(uses.sum(axis=1), own.column("total").to_numpy())
                add = sums.setdefault((lang, low), np.zeros((min(block, width - low), width), np.int64))
                for i in range(len(add)):
                    gap = shares[:, low + i:low + i + 1] - shares
                    add[i] += (gap * gap // shares).sum(axis=0)
                    gap = shares[:, low + i] - q
                    more = np.flatnonzero((uses[:, low + i] > 0) & (gap > 0))
                    value = gap[more] ** 2 // q[more]
                    if len(more) > top_terms:  # ties of the last one stay
                        top = value >= np.partition(value, -top_terms)[-top_terms]
                        more, value = more[top], value[top]
                    if len(more):
                        yield rows(lang, np.full(len(more), low + i), pa.nulls(len(more), pa.int64()),
                                   own.column("term").take(pa.array(more)), value)
        if sum(own.size for own in sums.values()) > 1 << 21:
            yield from handed_on()
    yield from handed_on()


def source_divergence(docs: DataFrame, least_documents: int = 3, top_terms: int = 200,
                      held_counts: int = HELD_COUNTS, source_block: int = SOURCE_BLOCK) -> DataFrame:
    """Compares the word use of every source with that of its language.

    ``docs`` needs ``lang``, ``source`` and ``text``, where null is read as an
    empty string; other columns are ignored and repeated rows count again.  Terms
    are runs of letters without regard to the case of A-Z.  A language keeps the
    terms that occur in ``least_documents`` of its documents.  With p and q the
    smoothed shares of a term in parts per billion, its divergence is
    (p - q)^2 / q, rounded down.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` has, for each
    other source of the language, the sum over all kept terms; a source without
    terms is compared like any other.  Part ``term`` has the ``top_terms`` terms
    that the source uses more than its language does, by divergence.  Ranks go by
    falling value, ties by item.  No documents give no rows.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    scratch = Scratch(docs.sparkSession)
    by_lang = docs.select("lang", "source").distinct().groupBy("lang").agg(F.sort_array(F.collect_list("source")).alias("names"))
    sources = scratch.store(by_lang.select("lang", F.posexplode("names").alias("i", "source")), "sources")
    kept = scratch.store(merged_stripes(docs, sources, held_counts).where(F.col("documents") >= least_documents), "stripes")

    terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    uses = kept.select("lang", F.inline("counts")).groupBy("lang", "i").agg(F.sum("n").alias("uses"))
    # What shares are taken of: all uses, and one more for each kept term.
    totals = scratch.store(
        sources.join(uses, ["lang", "i"], "left").join(terms, "lang").groupBy("lang", "terms").agg(
            F.sum("uses").alias("all_uses"),
            F.sort_array(F.collect_list(F.struct("i", F.coalesce("uses", F.lit(0)).alias("uses")))).alias("by_source"))
        .select("lang", (F.coalesce("all_uses", F.lit(0)) + F.col("terms")).alias("total"),
                F.transform("by_source", lambda s: s["uses"] + F.col("terms")).alias("totals")), "totals")
    blocks = F.explode(F.sequence(F.lit(0), F.size("totals") - 1, F.lit(source_block)))
    parts = scratch.store(
        kept.join(totals, "lang").select("lang", "term", "counts", "total", "totals", blocks.alias("low"))
        .mapInArrow(lambda stream: _divergences(stream, source_block, top_terms), PARTS), "parts")

    order = [F.desc("value"), F.asc("item")]
    own = parts.where("term is not null").join(sources, ["lang", "i"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    sums = parts.where("term is null").groupBy("lang", "i", "j").agg(F.sum("value").alias("value"))
    others = sources.select("lang", F.col("i").alias("j"), F.col("source").alias("item"))
    pairs = (sources.join(others, "lang").where(F.col("i") != F.col("j")).join(sums, ["lang", "i", "j"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    result = scratch.store(top_k(own, ["lang", "source"], order, top_terms).unionByName(
        top_k(pairs, ["lang", "source"], order, 2**31 - 1)), "divergence")
    scratch.remove("sources", "stripes", "totals", "parts")
    return result


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word use of every source of ``documents`` against the other sources of its language."""
    return source_divergence(spark.read.parquet(table_path(data_dir, "documents")))

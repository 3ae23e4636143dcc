"""A similarity join of texts by the Jaccard index of their word n-grams.

Every text gets a signature of MinHash values.  Texts that agree on all values
of some band share a bucket; there each is paired with the bucket's centres
instead of with every other member, so pairs grow with the number of texts even
where thousands are alike.  A pair's values are then compared a few at a time,
and the pair is dropped as soon as the agreements seen so far make it too
unlikely that it reaches the threshold.  The pairs that survive are verified on
their full n-gram sets.  Where members of a bucket are still in different groups
after that, they are compared with one another, in blocks over many tasks.  Every
similar pair now lies within a group; the groups' texts are compared in blocks as
well, with the same early drops, to count every text's links.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from quarry.llm import batches
from quarry.sources.tables import table_path

WORDS = 5
THRESHOLD = 0.8
BAND_VALUES = 4
BANDS = 20
#: A pair is dropped when the chance that it reaches the threshold is below this.
TOLERANCE = 1e-6
STEP = 10
#: A bucket's members are compared with one another in parts of about this many bytes of n-gram sets.
PART_BYTES = 1 << 20
#: The same for the texts of a group, of which each is sent once per part.
GROUP_PART_BYTES = 4 << 20

_SEEDS = batches.random_values(11, BAND_VALUES * BANDS).astype(np.uint32) | np.uint32(1)
_SHIFTS = (batches.random_values(12, BAND_VALUES * BANDS) >> np.uint64(32)).astype(np.uint32)


def signatures(shingles: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """MinHash values, one line per text; texts without shingles have zeros."""
    out = np.zeros((len(rows) - 1, len(_SEEDS)), np.uint32)
    live = np.flatnonzero(np.diff(rows))
    for low in range(0, len(live), 1024):
        part = live[low:low + 1024]
        values = (shingles[rows[part[0]]:rows[part[-1] + 1]] >> np.uint64(32)).astype(np.uint32)
        starts = rows[part] - rows[part[0]]
        for k, (seed, shift) in enumerate(zip(_SEEDS, _SHIFTS)):
            hashed = (values ^ shift) * seed
            out[part, k] = np.minimum.reduceat(hashed ^ (hashed >> np.uint32(15)), starts)
    return out


def least_agreements(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> np.ndarray:
    """How many of the first STEP, 2 STEP, ... values must agree for a pair to stay.

    With all similarities equally likely beforehand, the chance that a pair with
    m agreements among n values reaches the threshold is that of at most m
    successes in n + 1 draws that succeed with the threshold's probability.
    """
    least = []
    for n in range(STEP, len(_SEEDS) + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        least.append(m)
    return np.array(least)


def _distinct(shingles: np.ndarray, rows: np.ndarray) -> list[bytes]:
    """Every text's distinct n-gram hashes, in ascending order."""
    return [np.unique(shingles[low:high]).tobytes() for low, high in zip(rows[:-1], rows[1:])]


def text_signatures(docs: DataFrame, words: int) -> DataFrame:
    """``id``, ``digest`` of the n-gram set and ``bands`` of texts with words."""

    def compute(column):
        shingles, rows = batches.shingle_hashes(*batches.word_hashes(*batches.text_bytes(column)), words)
        found = signatures(shingles, rows)
        grouped = found.astype(np.uint64).reshape(-1, BANDS, BAND_VALUES)
        bands = np.zeros(grouped.shape[:2], np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
        for k in range(BAND_VALUES):
            bands = batches.mix(bands * np.uint64(0x9E3779B97F4A7C15) + grouped[:, :, k])
        places = pa.array(np.arange(0, bands.size + 1, BANDS), pa.int32())
        digests = [hashlib.blake2b(x, digest_size=16).digest() if x else None for x in _distinct(shingles, rows)]
        return [pa.array(digests, pa.binary()),
                pa.ListArray.from_arrays(places, pa.array(bands.ravel().view(np.int64)))]

    return batches.with_columns_of(docs, "text", [
        StructField("digest", BinaryType()), StructField("bands", ArrayType(LongType()))], compute).drop("text").where("digest is not null")


def text_sets(docs: DataFrame, words: int) -> DataFrame:
    """``docs`` with each text replaced by its ``signature`` and its packed n-gram set, ``shingles``."""

    def compute(column):
        shingles, rows = batches.shingle_hashes(*batches.word_hashes(*batches.text_bytes(column)), words)
        return [pa.array([line.tobytes() for line in signatures(shingles, rows)], pa.binary()),
                pa.array(_distinct(shingles, rows), pa.binary())]

    return batches.with_columns_of(docs, "text", [
        StructField("signature", BinaryType()), StructField("shingles", BinaryType())], compute).drop("text")


def _verified(pairs: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose sets reach the threshold, with their similarity."""
    least = least_agreements(threshold)

    def judge(stream):
        for batch in stream:
            names = ("a", "b", "signature_a", "signature_b", "shingles_a", "shingles_b")
            a, b, sign_a, sign_b, sets_a, sets_b = (batch.column(batch.schema.get_field_index(n)) for n in names)
            signed = [np.frombuffer(b"".join(s.to_pylist()), np.uint32).reshape(-1, len(_SEEDS))
                      for s in (sign_a, sign_b)]
            live = np.arange(batch.num_rows)
            agreed = np.zeros(batch.num_rows, np.int64)
            for k, need in enumerate(least):  # only pairs still alive are compared further
                part = slice(k * STEP, (k + 1) * STEP)
                agreed[live] += (signed[0][live, part] == signed[1][live, part]).sum(axis=1)
                live = live[agreed[live] >= need]
            found, similarity = [], []
            for i in live:
                x, y = (np.frombuffer(s[int(i)].as_buffer(), np.uint64) for s in (sets_a, sets_b))
                if min(len(x), len(y)) < threshold * max(len(x), len(y)):
                    continue
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                if common >= threshold * (len(both) - common):
                    found.append(int(i))
                    similarity.append(common / (len(both) - common))
            keep = pa.array(found, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [a.take(keep), b.take(keep), pa.array(similarity, pa.float64())], names=["a", "b", "similarity"])

    return pairs.mapInArrow(judge, "a long, b long, similarity double")


def joining_links(ids: np.ndarray, roots: np.ndarray, sets: list[np.ndarray],
                  threshold: float) -> list[tuple[int, int, float]]:
    """(greater id, lesser id, similarity) of links that join all groups with a similar pair between them.

    ``roots`` names the group each text is in.  Every two texts of different groups
    are compared, unless links found before have joined the groups.
    """
    sizes = np.array([len(x) for x in sets])
    ends = np.cumsum(sizes)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    roots = np.unique(roots, return_inverse=True)[1]
    largest = np.bincount(roots).argmax()
    own, links = np.zeros(len(codes), np.int32), []
    for i in np.flatnonzero(roots != largest):  # one text of each pair is outside the largest group
        mine = codes[ends[i] - sizes[i]:ends[i]]
        own[mine] = 1
        common = np.add.reduceat(own[codes], ends - sizes)
        own[mine] = 0
        either = sizes[i] + sizes - common
        for j in np.flatnonzero((common >= threshold * either) & (roots != roots[i])):
            if roots[j] != roots[i]:
                links.append((int(max(ids[i], ids[j])), int(min(ids[i], ids[j])), float(common[j] / either[j])))
                roots[roots == roots[j]] = roots[i]
    return links


def _remaining_links(buckets: DataFrame, pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links between members of a bucket that no chain of ``pairs`` connects.

    Large buckets are cut into parts, and every two parts meet in a task.
    """
    members = buckets.where("size > 2").join(components(pairs), "id", "left").select(
        "id", "bucket", F.coalesce("root", "id").alias("root"))
    mixed = members.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    members = members.join(mixed.select("bucket"), "bucket").join(
        sets.select("id", F.greatest(F.length("shingles"), F.lit(1024)).alias("bytes")), "id")
    parts = members.groupBy("bucket").agg(F.ceil(F.sum("bytes") / PART_BYTES).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    blocks = members.join(parts, "bucket").withColumn("part", part).select(
        "id", "bucket", "root", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"), "parts"
    ).where("part <> other or parts = 1").select(
        "id", "bucket", "root", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        found = joining_links(table["id"].to_numpy(), table["root"].to_numpy(),
                              [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()], threshold)
        columns = list(zip(*found)) or [()] * 3
        return pa.table({name: pa.array(column, kind) for name, column, kind in zip(
            ("a", "b", "similarity"), columns, (pa.int64(), pa.int64(), pa.float64()))})

    return blocks.join(sets.select("id", "shingles"), "id").groupBy("bucket", "low", "high").applyInArrow(
        link, "a long, b long, similarity double").distinct()


def link_counts(parts: np.ndarray, signed: np.ndarray, sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """How many of the others each text is similar to.

    If the texts are of two ``parts``, only pairs across them are compared.
    """
    order = np.argsort([len(x) for x in sets], kind="stable")
    parts, signed, sets = parts[order], signed[order], [sets[i] for i in order]
    sizes = np.array([len(x) for x in sets])
    codes = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32), np.cumsum(sizes)[:-1])
    own, across, least = np.zeros(sizes.sum(), bool), parts.min() < parts.max(), least_agreements(threshold)
    counts = np.zeros(len(sets), np.int64)
    for i in range(len(sets)):
        live = np.arange(i + 1, np.searchsorted(sizes, sizes[i] / threshold + 1e-6, "right"))
        if across:
            live = live[parts[live] != parts[i]]
        agreed = np.zeros(len(live), np.int64)
        for k, need in enumerate(least):
            part = slice(k * STEP, (k + 1) * STEP)
            agreed += (signed[live, part] == signed[i, part]).sum(axis=1)
            live, agreed = live[agreed >= need], agreed[agreed >= need]
        if len(live):
            own[codes[i]] = True
            starts = np.cumsum(sizes[live]) - sizes[live]
            common = np.add.reduceat(own[np.concatenate([codes[j] for j in live])], starts, dtype=np.int64)
            own[codes[i]] = False
            live = live[common >= threshold * (sizes[i] + sizes[live] - common)]
            counts[live] += 1
            counts[i] += len(live)
    out = np.zeros(len(sets), np.int64)
    out[order] = counts
    return out


def _all_link_counts(classes: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``id`` and ``n_links`` of all texts in groups; ``classes`` is the groups' ``components``.

    Counts are formed where pairs are compared, so rows grow with texts and not with
    pairs.  Large groups are cut into parts, and every two parts meet in a task.
    """
    classes = classes.unionByName(classes.select(F.col("root").alias("id"), "root").distinct())
    parts = classes.join(sets.select("id", F.length("shingles").alias("bytes")), "id").groupBy("root").agg(
        F.count("*").alias("texts"), F.ceil(F.sum("bytes") / GROUP_PART_BYTES).cast("int").alias("parts"))
    classes = classes.join(parts, "root")
    blocks = classes.where("texts > 2").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).select(
        "id", "root", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).select(
        "id", "root", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))

    def count(table: pa.Table) -> pa.Table:
        parts = table["part"].to_numpy()
        if table["low"][0] != table["high"][0] and parts.min() == parts.max():
            counts = np.zeros(len(parts), np.int64)  # the other part is empty
        else:
            signed = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, len(_SEEDS))
            counts = link_counts(parts, signed, [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()], threshold)
        return pa.table({"id": table["id"], "n_links": pa.array(counts, pa.int64())})

    counted = blocks.join(sets, "id").groupBy("root", "low", "high").applyInArrow(count, "id long, n_links long")
    couples = classes.where("texts = 2").select("id", F.lit(1).cast("long").alias("n_links"))
    return counted.unionByName(couples).groupBy("id").agg(F.sum("n_links").alias("n_links"))


def similar_pairs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  words: int = WORDS, threshold: float = THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """(membership, pairs): texts with equal n-gram sets as one, their groups and their numbers of links.

    ``membership`` has a row per document with words: its id; ``member_of``, the least id
    with the same set of n-grams; ``class_id``, the least id that any chain of links joins
    it to; and ``n_links``, how many different sets reach the threshold with its own.
    ``pairs`` has links ``a`` > ``b`` that join each group; all pairs of a group would grow
    with the square of its size.  Rows without an id are left out.
    """
    scratch = batches.Scratch(docs.sparkSession)
    membership, pairs, sets = joined_texts(docs, scratch, doc_id, text, words, threshold)
    roots = scratch.store(components(pairs), "roots")
    counts = _all_link_counts(roots, sets, threshold).withColumnRenamed("id", "member_of")
    membership = batches.stored(_with_class(membership, roots).join(counts, "member_of", "left").select(
        "id", "member_of", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links")), "members")
    scratch.remove("ngrams", "roots")
    return membership, pairs


def joined_texts(docs: DataFrame, scratch: batches.Scratch, doc_id: str = "doc_id", text: str = "text",
                 words: int = WORDS, threshold: float = THRESHOLD) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(membership, links, sets): ``id`` and ``member_of``, and enough links to join all similar texts.

    Three centres are taken from every bucket: its least id, the least by an order
    that differs from bucket to bucket, and the text that meets most others in its
    buckets, which is mostly the one that the others were made from.  Members that
    these leave in different groups are all compared, so any similar pair in a bucket
    is in one group.  ``sets`` has the linked texts' n-grams; it is ``ngrams`` in
    ``scratch``, for the caller to remove.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    signed = scratch.store(text_signatures(texts, words), "signatures")
    first = signed.groupBy("digest").agg(F.min("id").alias("member_of"))
    membership = batches.stored(signed.select("id", "digest").join(first, "digest").drop("digest"), "classes")
    classes = membership.where("id = member_of").select("id").distinct()
    buckets = signed.select("id", "bands").join(classes, "id", "left_semi").select(
        "id", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    buckets = scratch.store(buckets.join(sizes, "bucket"), "buckets")
    met = buckets.groupBy("id").agg(F.sum("size").alias("met"))
    centres = buckets.join(met, "id").groupBy("bucket").agg(
        F.min("id").alias("low"), F.min(F.col("id").bitwiseXOR(F.col("bucket"))).alias("other"),
        F.max(F.struct("met", "id"))["id"].alias("middle"))
    candidates = scratch.store(buckets.join(centres, "bucket").select(
        "id", F.explode(F.array("low", F.col("other").bitwiseXOR(F.col("bucket")), "middle")).alias("centre"))
        .where("id <> centre").select(
        F.greatest("id", "centre").alias("a"), F.least("id", "centre").alias("b")).distinct(), "candidates")
    scratch.remove("signatures")
    paired = candidates.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = scratch.store(text_sets(texts.join(paired.hint("merge"), "id", "left_semi"), words)
                         .dropDuplicates(["id"]), "ngrams")
    side = lambda name: sets.select(F.col("id").alias(name), F.col("signature").alias(f"signature_{name}"),
                                    F.col("shingles").alias(f"shingles_{name}"))
    pairs = batches.stored(
        _verified(candidates.join(side("a"), "a").join(side("b"), "b"), threshold), "links")
    scratch.remove("candidates")
    more = batches.stored(_remaining_links(buckets, pairs, sets, threshold), "remaining-links")
    scratch.remove("buckets")
    return membership, pairs.unionByName(more), sets


def components(pairs: DataFrame) -> DataFrame:
    """Connected groups of the graph with edges ``a`` > ``b``: ``id`` and ``root``, its least id.

    Every round points each node's larger neighbours at its least one, then
    does the same among the smaller ones; the edges end up as stars around the
    roots.  Each round is written to the shared folder.
    """
    edges = pairs.select("a", "b").distinct()
    scratch, seen, turn = batches.Scratch(pairs.sparkSession), None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = edges.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")
        ).select("e.*").where("a <> b").distinct()
        edges = scratch.store(edges, f"stars-{turn}")
        if turn:
            scratch.remove(f"stars-{turn - 1}")
        turn += 1
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        seen = state


def groups(membership: DataFrame, pairs: DataFrame) -> DataFrame:
    """``id`` and ``class_id`` of every document with words: the least id it is linked to, by any chain."""
    return _with_class(membership, components(pairs))


def _with_class(membership: DataFrame, roots: DataFrame) -> DataFrame:
    return membership.join(roots.withColumnRenamed("id", "member_of"), "member_of", "left").select(
        "id", "member_of", F.coalesce("root", "member_of").alias("class_id"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its class of near copies and its number of links.

    A link joins two different texts whose sets of five-word runs overlap by
    0.8 or more; ``n_links`` counts all those of the document's text, and
    ``n_copies`` the documents with the same set of runs, itself included.
    A document without words is alone in its class.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    membership, _ = similar_pairs(docs)
    copies = membership.groupBy("member_of").agg(F.count("*").alias("n_copies"))
    classes = membership.join(copies, "member_of")
    return docs.select("doc_id").join(classes, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", F.coalesce("class_id", F.col("doc_id").cast("long")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: of each class the document with the least id stays.

    Documents without words or without an id all stay.
    """
    scratch = batches.Scratch(docs.sparkSession)
    membership, links, _ = joined_texts(docs, scratch)
    scratch.remove("ngrams")
    extra = groups(membership, links).where("id <> class_id").select(F.col("id").alias("doc_id")).distinct()
    extra = batches.stored(extra, "extra-copies")  # its size is known to the join below
    return docs.join(extra, "doc_id", "left_anti")

"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

A document is its set of distinct word shingles, and two documents are linked
when the Jaccard similarity of their sets reaches a threshold.  The search:

1. Documents with equal sets form one class; only class representatives are
   compared, so thousands of copies cost no more than one.
2. Each representative is posted under every (coordinate, value) pair of its
   MinHash signature.  Linked documents agree in at least ``min_matches``
   coordinates, so (prefix rule) they already meet among the first
   ``coordinates - min_matches + 1``; whoever shares nothing there leaves first.
3. Values that nobody else has can never match.  A document left with fewer
   than ``min_matches`` shared values leaves too, and the others keep only their
   rarest shared postings, again as many as the prefix rule needs.
4. Every document is first compared with its hub, the best connected document
   of its postings, and with that one's hub.  That joins large groups with two
   comparisons for each member at most.
5. Groups then meet in rounds.  In each, every posting with documents of several groups gets
   a new hub, and a document is compared with the hub of another group with which it shares most
   postings.  The rounds end when one finds next to no links, so that large groups grow together
   by a few links for each member.
6. After that, only documents that are not yet in one group are compared.  Two
   that are close to one hub differ exactly where their differences from the hub
   differ, and these are short lists.  For all others the postings are merged,
   skipping pairs whose unmatched coordinates or sizes rule out the threshold.
7. Every link is confirmed on full shingle sets, or on full differences from a common hub.

At a similarity of exactly 0.85 a pair of documents is missed with a
probability below 1e-5 for the default signature; closer pairs far less often.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breakwatch.llm.batches import read_corpus, slices, text_or_empty
from breakwatch.llm.components import connected_components
from breakwatch.sources.sinks import use_shared_checkpoints

COORDINATES = 64
MIN_MATCHES = 41
# A document this similar to its hub (percent) is compared through their differences.
HUB_PERCENT = 30
# Documents whose sets are compared are found by broadcasting their ids, up to this many.
BROADCAST_IDS = 1_000_000
# Groups meet in another round as long as one finds this many links; the last step finds the others all the same.
LINKS_WORTH_A_ROUND = 100
# Up to this many documents around one hub are joined with each other.
FEW_AROUND_HUB = 64
# More are compared in packs whose differences from the hub have about this many elements; each document counts as some more.
PACK_ELEMENTS = 262_144
_ROW_ELEMENTS = 32
# Shingles hashed against all coordinates at a time.
_HASH_ROWS = 16_384


def _shingle_sets(texts: list[str], words_each: int) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of each text.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case; a text with fewer words than a shingle is one shingle.
    """
    words = [t.encode().lower().split() for t in texts]
    flat = list(chain.from_iterable(words))
    hashed = np.zeros(0, np.uint64)
    if flat:
        hashed = pd.util.hash_array(np.array(flat, dtype=object), categorize=False)
    runs = max(0, len(hashed) - words_each + 1)
    rolled = _combine([hashed[i : i + runs] for i in range(words_each)], words_each)
    start = 0
    for own in words:
        end = start + len(own)
        if len(own) >= words_each:
            yield np.unique(rolled[start : end - words_each + 1])
        elif own:
            yield _combine([hashed[i : i + 1] for i in range(start, end)], len(own))
        else:
            yield np.zeros(0, np.uint64)
        start = end


def _combine(columns: list[np.ndarray], length: int) -> np.ndarray:
    out = np.full(len(columns[0]), length, np.uint64)
    for column in columns:
        out = (out ^ column) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _minhash(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), _HASH_ROWS):
        part = shingles[i : i + _HASH_ROWS]
        low = np.minimum(low, (factors[:, None] * part + offsets[:, None]).min(axis=1))
    return (low >> np.uint64(32)).astype(np.uint32).view(np.int32)


def shingle_signatures(docs: DataFrame, shingle_words: int = 5, coordinates: int = COORDINATES) -> DataFrame:
    """``doc_id, n_shingles, set_key, signature`` of every document.

    ``set_key`` is a 128-bit digest of the shingle set; an empty set has none.
    The signature has one 32-bit value for each coordinate.
    """
    from hashlib import blake2b

    draws = np.random.default_rng(20240501)
    factors = draws.integers(1, 2**63, coordinates, np.uint64) * np.uint64(2) + np.uint64(1)
    offsets = draws.integers(0, 2**63, coordinates, np.uint64)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts):
                rows = []
                for s in _shingle_sets(texts[a:b], shingle_words):
                    key = blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                    signature = _minhash(s, factors, offsets) if len(s) else None
                    rows.append((len(s), key, signature))
                out = pd.DataFrame(rows, columns=["n_shingles", "set_key", "signature"])
                out.insert(0, "doc_id", batch["doc_id"].iloc[a:b].array)
                yield out

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")).mapInPandas(
        sign, "doc_id long, n_shingles long, set_key binary, signature array<int>"
    )


def _full_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, shingles`` of the documents in ``wanted(doc_id)``."""

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts):
                sets = [s.view(np.int64) for s in _shingle_sets(texts[a:b], shingle_words)]
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[a:b].array, "shingles": sets})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    return texts.join(wanted, "doc_id", "left_semi").mapInPandas(shingle, "doc_id long, shingles array<long>")


def _with_similarity(pairs: DataFrame, sets: DataFrame, apart: Column | None = None) -> DataFrame:
    """``pairs(a, b)`` with the exact size of both sets' intersection and union; ``apart`` may use the sets."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_sa"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_sb"))
    both = F.size(F.array_intersect("_sa", "_sb"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .withColumn("both", both)
        .withColumn("either", F.size("_sa") + F.size("_sb") - F.col("both"))
        .select(*pairs.columns, "both", "either", *([] if apart is None else [apart.alias("apart")]))
    )


def _postings(classes: DataFrame, coordinates: int, min_matches: int) -> DataFrame:
    """Representatives that may have a partner, with their rarest shared signature entries.

    ``doc_id, n_shingles, shared, lone (bit per coordinate that nobody shares), prefix``.
    """
    # A posting's key holds the coordinate in the upper and the value in the lower 32 bits.
    low = F.col("value").cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    entries = classes.select("doc_id", "n_shingles", F.posexplode("signature").alias("coordinate", "value")).select(
        "doc_id", "n_shingles", F.shiftleft(F.col("coordinate").cast("long"), 32).bitwiseOR(low).alias("entry")
    )

    def shared(posted: DataFrame) -> DataFrame:
        met = posted.groupBy("entry").agg(F.count(F.lit(1)).alias("met")).where("met > 1")
        return posted.join(met, "entry")

    first = entries.where(F.shiftright("entry", 32) <= coordinates - min_matches)
    alive = shared(first).select("doc_id").distinct().checkpoint()
    prefix_length = F.col("shared") - min_matches + 1
    bit = F.shiftright("entry", 32).cast("int")
    return (
        shared(entries.join(alive, "doc_id", "left_semi"))
        .groupBy("doc_id", "n_shingles")
        .agg(
            F.count(F.lit(1)).cast("int").alias("shared"),
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("met_bits"),
            F.array_sort(F.collect_list(F.struct("met", "entry"))).alias("ordered"),
        )
        .where(F.col("shared") >= min_matches)
        .select(
            "doc_id",
            "n_shingles",
            "shared",
            F.bitwise_not("met_bits").alias("lone"),
            F.slice("ordered", F.lit(1), prefix_length)["entry"].alias("prefix"),
        )
    )


def near_duplicate_links(
    docs: DataFrame,
    classes: DataFrame,
    *,
    min_percent: int = 85,
    shingle_words: int = 5,
    coordinates: int = COORDINATES,
    min_matches: int = MIN_MATCHES,
) -> DataFrame:
    """Confirmed links ``(a, b)`` that connect every group of similar class representatives.

    ``classes`` holds ``doc_id, n_shingles, signature`` for one document of each
    distinct shingle set.  Linked documents that an earlier link has already put into
    one group need no link of their own, so the table grows with the number of
    documents and not with the square of a group's size.
    """
    if not 1 <= min_matches <= coordinates <= 64:
        raise ValueError("1 <= min_matches <= coordinates <= 64 must hold")
    posted = _postings(classes, coordinates, min_matches).checkpoint()
    sets = _full_sets(docs, posted.select("doc_id"), shingle_words).dropDuplicates(["doc_id"]).checkpoint()
    similar = F.col("both") * 100 >= F.col("either") * min_percent

    under = posted.select("doc_id", F.struct("shared", -F.col("doc_id")).alias("rank"), F.explode("prefix").alias("entry"))
    best = under.groupBy("entry").agg(F.max("rank").alias("hub"))
    hubs = under.join(best, "entry").groupBy("doc_id").agg(F.max("hub").alias("hub"))
    first = hubs.select(F.col("doc_id").alias("a"), (-F.col("hub.col2")).alias("b"), F.lit(1).alias("step")).checkpoint()
    # A hub's own hub is better connected still; comparing with it as well brings side groups to the centre.
    onward = first.select(F.col("a").alias("b"), F.col("b").alias("further")).where("b != further")
    second = first.join(onward, "b").select("a", F.col("further").alias("b"), F.lit(2).alias("step"))
    spokes = first.union(second)
    near_hub = F.col("both") * 100 >= F.col("either") * HUB_PERCENT
    differences = F.concat(F.array_except("_sa", "_sb"), F.array_except("_sb", "_sa"))
    measured = _with_similarity(spokes, sets, F.when(near_hub, differences)).checkpoint()
    hub_links = measured.where(similar & (F.col("a") != F.col("b"))).select("a", "b")
    labels, round_links = _link_groups(posted, connected_components(hub_links), sets, min_percent)

    hub = F.struct(F.col("apart").isNotNull().alias("near"), "step", F.col("b").alias("hub"), "apart")
    known = measured.groupBy(F.col("a").alias("doc_id")).agg(F.max(hub).alias("known")).select("doc_id", "known.hub", "known.apart")
    members = (
        posted.join(known, "doc_id")
        .join(labels, "doc_id")
        .checkpoint()
    )
    hub_pairs = _links_around_hubs(members, min_percent)
    pairs = _posting_pairs(members, min_percent, coordinates - min_matches, 64 - coordinates)
    late_links = _with_similarity(pairs, sets).where(similar).select("a", "b")
    return reduce(DataFrame.union, [hub_links, *round_links, hub_pairs, late_links])


def _link_groups(posted: DataFrame, groups: DataFrame, sets: DataFrame, min_percent: int) -> tuple[DataFrame, list[DataFrame]]:
    """Join groups in rounds until one adds few links: ``(doc_id, component)`` of all in ``posted``, and the links found."""
    named = posted.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    labels = named.select("doc_id", F.coalesce("component", "doc_id").alias("component")).checkpoint()
    links: list[DataFrame] = []
    while True:
        # Another order in each round makes other documents hubs.
        rank = F.xxhash64("doc_id", F.lit(len(links))).alias("rank")
        under = posted.join(labels, "doc_id").select("doc_id", "component", "n_shingles", rank, F.explode("prefix").alias("entry"))
        hub = F.max(F.struct("rank", "doc_id", "component", "n_shingles")).alias("hub")
        best = under.groupBy("entry").agg(hub, F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low < _high")
        sizes = F.col("n_shingles"), F.col("hub.n_shingles")
        met = under.join(best.select("entry", "hub"), "entry").where(
            (F.col("component") != F.col("hub.component")) & (F.least(*sizes) * 100 >= F.greatest(*sizes) * min_percent)
        )
        matches = met.groupBy("doc_id", "component", "hub").agg(F.count(F.lit(1)).alias("matches"))
        nearest = matches.groupBy("doc_id", "component").agg(F.max(F.struct("matches", "hub")).alias("best"))
        pairs = nearest.select(F.col("doc_id").alias("a"), F.col("best.hub.doc_id").alias("b"), "component", F.col("best.hub.component").alias("other"))
        found = _with_similarity(pairs, sets).where(F.col("both") * 100 >= F.col("either") * min_percent).checkpoint()
        links.append(found.select("a", "b"))
        merged = connected_components(found.select(F.col("component").alias("a"), F.col("other").alias("b")))
        joined = labels.join(merged.select(F.col("node").alias("component"), F.col("component").alias("into")), "component", "left")
        labels = joined.select("doc_id", F.coalesce("into", "component").alias("component")).checkpoint()
        if found.count() < LINKS_WORTH_A_ROUND:
            return labels, links


def _links_around_hubs(members: DataFrame, min_percent: int) -> DataFrame:
    """Links that join documents of different groups that are close to one hub.

    Two sets differ in the elements that exactly one of their differences from the hub has.  Few documents around
    a hub are joined with each other.  Many are dealt into packs, and each two packs yield only the links that
    join groups, not all links between them.
    """
    near = members.where(F.col("apart").isNotNull()).select("doc_id", "component", "hub", "n_shingles", "apart")
    around = near.groupBy("hub").agg(
        F.count(F.lit(1)).alias("around"),
        F.ceil(F.sum(F.size("apart") + _ROW_ELEMENTS) / PACK_ELEMENTS).alias("packs"),
        F.min("component").alias("_low"),
        F.max("component").alias("_high"),
    )
    near = near.join(around.where("_low < _high").drop("_low", "_high"), "hub")

    few = near.where(F.col("around") <= FEW_AROUND_HUB)
    x, y = few.alias("x"), few.alias("y")
    sizes = F.col("x.n_shingles") + F.col("y.n_shingles")
    most = sizes * (100 - min_percent) / (100 + min_percent) + 1e-6
    own, other = F.size("x.apart"), F.size("y.apart")
    joined = x.join(
        y,
        (F.col("x.hub") == F.col("y.hub"))
        & (F.col("x.doc_id") < F.col("y.doc_id"))
        & (F.col("x.component") != F.col("y.component"))
        & (F.abs(own - other) <= most)
        & (own + other - 2 * F.size(F.array_intersect("x.apart", "y.apart")) <= most),
    ).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))

    pack = F.pmod(F.xxhash64("doc_id"), "packs")
    met = F.filter(F.sequence(F.lit(0).cast("long"), F.col("packs") - 1), lambda p: (p != F.col("pack")) | (F.col("packs") == 1))
    packed = (
        near.where(F.col("around") > FEW_AROUND_HUB)
        .withColumn("pack", pack)
        .withColumn("met", F.explode(met))
        .groupBy("hub", F.least("pack", "met").alias("first"), F.greatest("pack", "met").alias("second"))
    )
    return joined.union(packed.applyInPandas(lambda docs: _joining_links(docs, min_percent), "a long, b long"))


def _joining_links(docs: pd.DataFrame, min_percent: int) -> pd.DataFrame:
    """As few links between similar documents as join all their components; ``apart`` is each one's difference from a common hub."""
    ids, shingles = docs["doc_id"].to_numpy(), docs["n_shingles"].to_numpy()
    size = docs["apart"].map(len).to_numpy()
    ends = np.cumsum(size)
    # Elements are numbered, and the documents that hold each lie together.
    _, element = np.unique(np.concatenate(docs["apart"].to_numpy()), return_inverse=True)
    holders = np.repeat(np.arange(len(docs)), size)[np.argsort(element, kind="stable")]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(element))])
    group = np.unique(docs["component"].to_numpy(), return_inverse=True)[1]
    links = []
    # One end of every link between groups lies outside the largest.
    for x in np.flatnonzero(group != np.bincount(group).argmax()):
        other = group != group[x]
        if not other.any():
            break
        held = [holders[bounds[e] : bounds[e + 1]] for e in element[ends[x] - size[x] : ends[x]]]
        both = np.bincount(np.concatenate(held), minlength=len(docs)) if held else 0
        most = (shingles[x] + shingles) * (100 - min_percent) / (100 + min_percent) + 1e-6
        similar = np.flatnonzero(other & (size[x] + size - 2 * both <= most))
        joined, at = np.unique(group[similar], return_index=True)
        links += [(ids[x], ids[y]) for y in similar[at]]
        group[np.isin(group, joined)] = group[x]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _posting_pairs(members: DataFrame, min_percent: int, may_differ: int, unused_bits: int) -> DataFrame:
    """Pairs of different groups that meet in a posting and may be similar; those around one hub are left out."""
    posted = (
        members.withColumn("near", F.col("apart").isNotNull())
        .select("*", F.posexplode("prefix").alias("at", "entry"))
        .withColumn("earlier", F.slice("prefix", F.lit(1), F.col("at")))
        .drop("prefix", "at", "shared", "apart")
    )
    x, y = posted.alias("x"), posted.alias("y")
    unmatched = F.bit_count(F.col("x.lone").bitwiseOR(F.col("y.lone"))) - unused_bits
    return x.join(
        y,
        (F.col("x.entry") == F.col("y.entry"))
        & (F.col("x.doc_id") < F.col("y.doc_id"))
        & (F.col("x.component") != F.col("y.component"))
        & ~((F.col("x.hub") == F.col("y.hub")) & F.col("x.near") & F.col("y.near"))
        & (F.least("x.n_shingles", "y.n_shingles") * 100 >= F.greatest("x.n_shingles", "y.n_shingles") * min_percent)
        & (unmatched <= may_differ)
        # Each pair once, where its postings first meet.
        & ~F.arrays_overlap("x.earlier", "y.earlier"),
    ).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))


def near_duplicates(
    docs: DataFrame,
    *,
    min_percent: int = 85,
    shingle_words: int = 5,
    coordinates: int = COORDINATES,
    min_matches: int = MIN_MATCHES,
) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    Returns one row for each row of ``docs`` (``doc_id``, ``text``; other columns are ignored):
    ``doc_id``, ``n_shingles`` (distinct shingles), ``component_id`` (smallest
    doc_id of the group) and ``kept`` (the document that stands for its group).

    A null, empty or blank text has no shingles and is linked with nothing.  A
    row without doc_id is linked with nothing, has no component_id and is kept.
    Repeated rows share one result.
    """
    use_shared_checkpoints(docs.sparkSession)
    signed = shingle_signatures(docs, shingle_words, coordinates).checkpoint()
    usable = signed.where(F.col("set_key").isNotNull() & F.col("doc_id").isNotNull())
    smallest = usable.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    classes = usable.join(smallest, ["set_key", "doc_id"], "left_semi").dropDuplicates(["doc_id"])
    links = near_duplicate_links(
        docs,
        classes,
        min_percent=min_percent,
        shingle_words=shingle_words,
        coordinates=coordinates,
        min_matches=min_matches,
    )
    groups = connected_components(links).withColumnRenamed("node", "first_id")
    named = (
        smallest.withColumnRenamed("doc_id", "first_id")
        .join(groups, "first_id", "left")
        .select("set_key", F.coalesce("component", "first_id").alias("component"))
    )
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "set_key")
        .join(named, "set_key", "left")
        .select("doc_id", "n_shingles", own.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: five-word shingles, similarity 0.85 or more."""
    return near_duplicates(read_corpus(spark, tables_dir))

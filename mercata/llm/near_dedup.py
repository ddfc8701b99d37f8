"""Near-duplicate groups from a join on MinHash signature coordinates.

Every distinct set of word shingles gets a signature of ``COORDINATES``
minima. Sets as similar as the threshold agree in at least ``MATCHES``
coordinates (the chance of fewer is about one in a million). Each coordinate
and value is a posting list of the sets that have it. Two sets with
``MATCHES`` common lists must meet in one of each set's rarest
``COORDINATES - MATCHES + 1`` lists, so longer lists are skipped, and most
sets, whose values nobody shares, take no part at all.

Inside a list, sets are first compared with its most typical member: the one
with the fewest shingles of its own. Pairs that collide in at least ``MATCHES``
coordinates are confirmed on full shingle sets.
Only sets that this leaves in different groups are compared further, and only
where their shared shingles are enough for a link. So a large group of near
copies costs about one comparison per member and list, and no link between
groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.components import connected_components
from mercata.llm.numbering import with_value_counts
from mercata.llm.storage import stored
from mercata.llm.text_arrays import SPACES, Texts, mixed, span_hashes, texts_of, window_hashes
from mercata.operators import bloom
from mercata.sources.tables import read_table

COORDINATES = 64
MATCHES = 36
# A shingle of at most so many sets is rare: its sets can be compared with each other.
RARE = 100
_BLOCK = 2048

_draws = np.random.RandomState(11)
_FACTORS = (_draws.randint(1, 1 << 62, COORDINATES).astype(np.uint64) << np.uint64(1)) | np.uint64(1)
_COORDINATE_CODES = _draws.randint(1, 1 << 62, COORDINATES).astype(np.uint64)


def shingle_sets(texts: Texts, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's ``size``-word shingles, A-Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    texts = texts.lowered()
    starts, ends, bounds = texts.spans(SPACES)
    words = span_hashes(texts.data, starts, ends)
    windows, window_bounds = window_hashes(words, bounds, size)
    for i in range(len(texts)):
        low, high = bounds[i], bounds[i + 1]
        if high - low >= size:
            yield np.unique(windows[window_bounds[i]:window_bounds[i + 1]])
        elif high > low:
            yield window_hashes(words[low:high], np.array([0, high - low]), int(high - low))[0]
        else:
            yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One number per coordinate, standing for the coordinate and its minimum."""
    lowest = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), _BLOCK):
        np.minimum(lowest, (_FACTORS[:, None] * shingles[None, at:at + _BLOCK]).min(axis=1), out=lowest)
    return mixed(lowest ^ _COORDINATE_CODES)


def _signatures(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(2)):
                counts, sets, signatures = [], [], []
                for shingles in shingle_sets(texts, size):
                    counts.append(len(shingles))
                    if len(shingles):
                        key = np.array([shingles.sum(dtype=np.uint64), mixed(shingles ^ _FACTORS[0]).sum(dtype=np.uint64)])
                        sets.append(key.tobytes())
                        signatures.append(signature(shingles).view(np.int64))
                    else:
                        sets.append(None)
                        signatures.append(None)
                part = batch.slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(counts, pa.int64()), pa.array(sets, pa.binary()),
                     pa.array(signatures, pa.list_(pa.int64()))],
                    ["doc_id", "row_key", "n_shingles", "set_key", "signature"])
    return rows


def _full_sets(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                sets = [s.view(np.int64) for s in shingle_sets(texts, size)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(sets, pa.list_(pa.int64()))],
                    ["row_key", "shingles"])
    return rows


def rare_postings(classes: DataFrame) -> DataFrame:
    """Rows (node, token): the lists in which each set can meet a similar one."""
    tokens = classes.select("node", F.explode("signature").alias("token"))
    lists = with_value_counts(tokens, "token", "length").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("length", "token"))).alias("lists"))
    # Values that no other set has are the rarest and take up places of the prefix.
    places = F.size("lists") - (MATCHES - 1)
    return (lists.where(places > 0)
            .select("node", F.explode(F.slice("lists", F.lit(1), places)).alias("list"))
            .select("node", F.col("list.token").alias("token")))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that collide often enough and whose full sets are similar.

    Signatures must agree in at least ``MATCHES`` coordinates, and the full
    sets must have a Jaccard similarity of at least ``percent``.
    """
    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}"),
                           F.col("signature").alias(f"signature_{name}"))

    collisions = F.size(F.array_intersect("signature_a", "signature_b"))
    colliding = pairs.join(side("a"), "a").join(side("b"), "b").where(collisions >= MATCHES)
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return colliding.where(common.cast("long") * 100 >= union.cast("long") * percent).select("a", "b")


def shingle_profile(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What other sets have of each set's shingles, and the lists of rare shingles.

    The profile has rows (node, size, shared, common): all shingles, those that
    another set has too, and those that more than ``RARE`` sets have. The lists
    have a row (shingle, node) for each of the 2 to ``RARE`` sets of a shingle.
    """
    shingles = sets.select("node", F.explode("shingles").alias("shingle"))
    counted = stored(with_value_counts(shingles, "shingle", "sets"), "shared-shingles")
    shared = counted.groupBy("node").agg(F.count(F.lit(1)).alias("shared"), F.count_if(F.col("sets") > RARE).alias("common"))
    profile = sets.select("node", F.size("shingles").cast("long").alias("size")).join(shared, "node")
    return profile, counted.where(F.col("sets") <= RARE).select("shingle", "node")


def _can_link(percent: int, common: str = "shared") -> Column:
    """Whether sets x and y are similar if they agree in all shingles that either may share."""
    most = F.least(f"x.{common}", f"y.{common}")
    return most * 100 >= (F.col("x.size") + F.col("y.size") - most) * percent


def _ordered_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def similar_groups(postings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Rows (node, component) for the sets that have a link."""
    profile, rare = shingle_profile(sets)
    profile = (profile.where(F.col("shared") * 100 >= F.col("size") * percent)
               .select("node", F.struct("node", "size", "shared", "common").alias("x")))
    lists = stored(postings.join(profile, "node").select("token", "x"), "lists")
    typical = lists.groupBy("token").agg(
        F.max(F.struct((F.col("x.shared") / F.col("x.size")).alias("typical"), "x")).alias("best"))
    first = stored(_ordered_pairs(lists.join(typical.select("token", F.col("best.x").alias("y")), "token")
                                  .where("x.node <> y.node").where(_can_link(percent))), "pairs")
    links = stored(confirmed(first, sets, percent), "links")
    groups = connected_components(links)

    placed = stored(lists.join(groups.select(F.col("node").alias("placed"), "component"),
                               F.col("x.node") == F.col("placed"), "left")
                    .select("token", "x", F.coalesce("component", "x.node").alias("component")), "placed")
    main = (placed.groupBy("token", "component").agg(F.count(F.lit(1)).alias("members"))
            .groupBy("token").agg(F.max(F.struct("members", "component")).alias("main"),
                                  F.count(F.lit(1)).alias("components"))
            .where("components > 1").select("token", F.col("main.component").alias("main")))
    divided = stored(placed.join(main, "token"), "divided")
    outside = divided.where("component <> main").select("token", "x", F.col("component").alias("of_x"))
    others = divided.select("token", F.col("x").alias("y"), F.col("component").alias("of_y"))
    apart = F.col("of_x") != F.col("of_y")
    # Sets without a common rare shingle agree in common ones at most; the others meet in a short list.
    rest = outside.join(others, (outside["token"] == others["token"]) & apart & _can_link(percent, "common"))
    undecided = stored(outside.select("x", "of_x").distinct(), "outside")
    near = placed.select("x", F.col("component").alias("of_x")).distinct()
    rare_x = rare.join(undecided, F.col("node") == F.col("x.node")).select("shingle", "x", "of_x")
    rare_y = rare.join(near, F.col("node") == F.col("x.node")).select("shingle", F.col("x").alias("y"), F.col("of_x").alias("of_y"))
    close = rare_x.join(rare_y, (rare_x["shingle"] == rare_y["shingle"]) & apart & _can_link(percent))
    rest = stored(_ordered_pairs(rest.select("x", "y").unionByName(close.select("x", "y"))), "pairs")
    more = confirmed(rest.join(first, ["a", "b"], "left_anti"), sets, percent)
    return connected_components(links.unionByName(more))


def _row_key(text: str, key: str) -> Column:
    return F.xxhash64(F.col(key), F.coalesce(F.col(text), F.lit("")))


def _judged(docs: DataFrame, words: int, percent: int, text: str, key: str) -> DataFrame:
    """Columns doc_id, n_shingles, component_id, kept, row_key and equals_kept.

    row_key is a hash of id and text; equals_kept tells whether the kept row
    of the group has the same one.
    """
    keyed = docs.select(F.col(key).alias("doc_id"), _row_key(text, key).alias("row_key"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    key_type = keyed.schema["doc_id"].dataType.simpleString()
    # The number tells equal rows apart; storing the rows fixes it.
    signed = stored(keyed.mapInArrow(_signatures(words), f"doc_id {key_type}, row_key long, n_shingles long, "
                                                         "set_key binary, signature array<long>")
                    .withColumn("number", F.monotonically_increasing_id()), "signatures")
    best = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key", "number"))
    # Equal sets are one node; storing the table fixes the node numbers.
    classes = stored(signed.where("set_key IS NOT NULL").groupBy("set_key")
                     .agg(best.alias("lowest"), F.min(F.struct("row_key", "signature")).alias("one"))
                     .select("set_key", "lowest", "one.*", F.monotonically_increasing_id().alias("node")), "classes")
    postings = stored(rare_postings(classes), "postings")

    compared = stored(classes.join(postings, "node", "left_semi").select("node", "row_key", "signature"), "compared")
    blocks = bloom.blocks_for(compared.count())
    wanted = bloom.tested(keyed.select("row_key", "text"), "row_key", bloom.filter_of(compared, "row_key", blocks),
                          blocks, "wanted").where("wanted").select("row_key", "text")
    sets = stored(wanted.mapInArrow(_full_sets(words), "row_key long, shingles array<long>").join(compared, "row_key")
                  .groupBy("node")
                  .agg(F.first("shingles").alias("shingles"), F.first("signature").alias("signature")), "shingles")

    groups = similar_groups(postings, sets, percent)
    members = classes.join(groups, "node", "left").select(
        "set_key", "lowest", F.coalesce("component", "node").alias("component"))
    lowest = members.groupBy("component").agg(F.min("lowest").alias("best"))
    reached = stored(members.join(lowest, "component").select("set_key", "best"), "components")
    return (signed.select("doc_id", "n_shingles", "set_key", "row_key", "number").join(reached, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("best.doc_id", "doc_id").alias("component_id"),
                    F.coalesce(F.col("number") == F.col("best.number"), F.lit(True)).alias("kept"), "row_key",
                    F.coalesce(F.col("row_key") == F.col("best.row_key"), F.lit(True)).alias("equals_kept")))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text",
                          key: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Two documents are linked when the sets of their ``words``-word shingles
    have a Jaccard similarity of at least ``percent``. component_id is the
    smallest doc_id that links reach, and exactly one row with that id is kept
    in each group. Documents without words (null text too) are linked with
    nothing and all kept. Null ids count as larger than all others. Other
    columns of ``docs`` are not read.
    """
    return _judged(docs, words, percent, text, key).select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text",
                     key: str = "doc_id") -> DataFrame:
    """The documents that stay, one row of each group, with all their columns.

    Each row is judged by its own text, also where rows share an id or have
    none. Of rows with equal id and text, any one stands for the others.
    """
    dropped = stored(_judged(docs, words, percent, text, key).where("NOT kept")
                     .select(F.col("row_key").alias("dropped"), "equals_kept").distinct(), "dropped")
    blocks = bloom.blocks_for(dropped.count())
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), _row_key(text, key).alias("row_key"))
    judged = bloom.tested(named, "row_key", bloom.filter_of(dropped, "dropped", blocks), blocks, "suspect")
    # Only documents that the filter suspects are shuffled.
    suspects = judged.where("suspect")
    stay = judged.where("NOT suspect").unionByName(
        suspects.join(dropped, F.col("row_key") == F.col("dropped"), "left_anti"))
    repeated = dropped.where("equals_kept")
    if not repeated.isEmpty():
        stay = stay.unionByName(suspects.join(repeated, F.col("row_key") == F.col("dropped"), "left_semi")
                                .dropDuplicates(["row_key"]))
    return stay.select("row.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), words=4)

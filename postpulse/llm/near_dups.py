"""Near duplicates by shared keys of word shingles.

Documents with the same shingle set form one class. Many random orders of all
shingles are fixed; a set's key joins the shingles that a few of them put first.
Two similar sets surely share one of their keys, and others hardly ever do. Keys
are inverted into lists of classes, and those of one class alone are left out.
Classes that share a list are compared by parity tables, and the pairs that
remain by their full sets.

A list may hold a large part of the corpus. So it is first compared with its
most central class alone; the classes that this connects need no comparison with
one another. What remains is sifted by parity tables of the sets: a class stays
in a list only if it may be similar to another one there that it isn't connected
with. The full sets of those that stay are compared in blocks of bounded size,
and a block returns just the links that connect more of its classes. So the rows
that leave any step grow with the number of classes, not with that of pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.components import connected_components
from postpulse.llm.filters import FILTER_BITS, may_hold, seen_filter
from postpulse.llm.scratch import evaluated_once, stored
from postpulse.llm.words import WHITE_SPACE_FOLDED, as_bytes, hash_windows, hash_words, mix, text_slices

#: How likely it may be that two sets just similar enough share no key.
MISSED = 1e-9
#: Shingles in a key, and keys of a set, at most. With more shingles, fewer strangers share a key.
KEY_SHINGLES = 3
MOST_KEYS = 64
#: How far, in standard deviations, a thinned parity table may miss the true similarity.
DEVIATIONS = 6
#: Lists in which a class is compared with the most central class.
HUB_LISTS = 8
#: Preceding values by which two classes tell in a list that they have met before.
BEFORE = 4
#: Bits of a parity table, in words of 64. Sets of that many shingles and more are thinned for it.
PARITY_WORDS = 8
PARITY = [f"p{i}" for i in range(PARITY_WORDS)]
#: Classes, and shingles of their sets, in a block of a list on average.
BLOCK_CLASSES = 512
BLOCK_SHINGLES = 1 << 18
#: Shingles that are ordered, or that a block compares, at a time.
STRIP = 4096


def shingle_sets(texts: pa.Array, words: int):
    """The distinct shingles of each text as ascending 64-bit hashes; a shorter text is one shingle."""
    for start, end in text_slices(texts):
        hashes, starts = hash_words(as_bytes(texts[start:end]), WHITE_SPACE_FOLDED)
        windows = hash_windows(hashes, words)
        for first, after in zip(starts[:-1], starts[1:]):
            length = after - first
            own = windows[first : after - words + 1] if length >= words else hash_windows(hashes[first:after], length or 1)
            own = np.sort(own.view(np.int64))
            yield own[np.concatenate([[True], own[1:] != own[:-1]])[: len(own)]]


def parity_table(shingles: np.ndarray, level: int) -> np.ndarray:
    """For each slot, whether an odd number of shingles falls into it; a 2 ** level-th of them count.

    Two tables differ in no more slots than there are shingles that only one set has.
    """
    counted = shingles[shingles & ((1 << level) - 1) == 0]
    slots = np.bincount((counted >> 20) & (64 * PARITY_WORDS - 1), minlength=64 * PARITY_WORDS)
    return np.packbits((slots & 1).astype(np.uint8)).view(np.int64)


def parity_levels(size: int, percent: int) -> list[int]:
    """The levels at which a set of this size meets all similar ones that are no smaller, and its own first."""
    level = lambda n: max(0, n.bit_length() - (64 * PARITY_WORDS - 1).bit_length())
    return list(range(level(size), level(size * 100 // percent) + 1))


def key_orders(percent: int) -> np.ndarray:
    """Factors that put shingles in random orders: a row for each key, as many as sets of this similarity need."""
    similarity = min(percent, 99) / 100
    for shingles in range(KEY_SHINGLES, 0, -1):
        keys = math.ceil(math.log(MISSED) / math.log1p(-(similarity**shingles)))
        if keys <= MOST_KEYS:
            break
    return mix(np.arange(keys * shingles, dtype=np.uint64)).astype(np.uint32).reshape(keys, shingles) | np.uint32(1)


def first_shingles(shingles: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The place of the first shingle of a set in each order; zeros for an empty set."""
    if not len(shingles):
        return np.zeros(orders.size, dtype=np.uint32)
    short, factors = shingles.astype(np.uint32), orders.reshape(-1, 1)
    first = (short[:STRIP] * factors).min(axis=1)
    for at in range(STRIP, len(short), STRIP):
        np.minimum(first, (short[at : at + STRIP] * factors).min(axis=1), out=first)
    return first


def set_keys(firsts: list[np.ndarray], orders: np.ndarray) -> np.ndarray:
    """A row of keys for each set, given its first shingles."""
    length = orders.shape[1]
    joined = np.array(firsts, dtype=np.uint64).reshape(-1)
    return hash_windows(joined, length)[::length].view(np.int64).reshape(-1, len(orders))


def _sketches(text: Column, words: int, percent: int) -> Column:
    parity = pa.list_(pa.struct({"level": pa.int32(), "bits": pa.list_(pa.int64())}))
    kind = pa.struct({"n": pa.int64(), "set": pa.binary(), "keys": pa.list_(pa.int64()), "parity": parity})
    orders = key_orders(percent)

    @F.arrow_udf("struct<n: bigint, set: binary, keys: array<bigint>, parity: array<struct<level: int, bits: array<bigint>>>>")
    def sketches(texts: pa.Array) -> pa.Array:
        out, firsts = [], []
        for own in shingle_sets(texts, words):
            firsts.append(first_shingles(own, orders))
            tables = [{"level": k, "bits": parity_table(own, k)} for k in parity_levels(len(own), percent)]
            digest = xxhash.xxh3_128_digest(own.tobytes())
            out.append({"n": len(own), "set": digest, "parity": tables})
        for row, keys in zip(out, set_keys(firsts, orders)):
            row["keys"] = keys
        return pa.array(out, kind)

    return sketches(text)


def _full_sets(nodes, words: int) -> object:
    @F.arrow_udf("array<bigint>")
    def full_sets(ids: pa.Array, texts: pa.Array) -> pa.Array:
        wanted = may_hold(nodes.value, ids.fill_null(0).to_numpy(zero_copy_only=False))
        sets = shingle_sets(pc.if_else(pa.array(wanted), texts, None), words)
        return pa.array([s if w else None for s, w in zip(sets, wanted)], pa.list_(pa.int64()))

    return evaluated_once(full_sets)


def _sets_of(nodes: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """The full sets (id, set) of these nodes, and of a few others."""
    wanted = seen_filter(nodes, bits=FILTER_BITS // 2)
    sets = docs.select(F.col("doc_id").alias("id"), _full_sets(wanted, words)("doc_id", "text").alias("set"))
    return stored(sets.where("set is not null and size(set) > 0"), "sets")


def _likely(a: str, b: str, percent: int) -> Column:
    """Whether two rows of lists can be similar enough by the sizes and the parity tables of their sets."""
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    differing = sum(F.bit_count(F.col(f"{a}.{p}").bitwiseXOR(F.col(f"{b}.{p}"))) for p in PARITY)
    level = F.col(f"{a}.level")
    most = (n_a + n_b) * ((100 - percent) / (100 + percent)) / F.pow(F.lit(2.0), level)
    margin = F.when(level > 0, F.sqrt(most) * DEVIATIONS).otherwise(1e-6)
    return (n_a * 100 >= n_b * percent) & (n_b * 100 >= n_a * percent) & (differing <= most + margin)


def _confirmed(likely: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    likely = stored(likely, "likely-pairs")
    sets = _sets_of(likely.select(F.explode(F.array("a", "b"))), docs, words)
    shared = F.size(F.array_intersect("sa", "sb"))
    return (
        likely.join(sets.select(F.col("id").alias("a"), F.col("set").alias("sa")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("set").alias("sb")), "b")
        .where(shared * 100 >= (F.size("sa") + F.size("sb") - shared) * percent)
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """For each row of docs: doc_id, n_shingles (distinct), component_id, kept.

    Two rows are linked if their shingle sets of `words` words (split at ASCII
    white space, A-Z folded) have a Jaccard similarity of `percent` % or more.
    component_id is the smallest doc_id that links lead to; `kept` marks its row.

    A row without words, or with a null text, is linked with nothing. A row
    with a null doc_id has no component and is kept. Rows with one doc_id count
    as linked, so repeated rows are kept or dropped together.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    rows = docs.select("doc_id", _sketches(F.col("text"), words, percent).alias("s")).select("doc_id", "s.*")
    rows = stored(rows, "sketches")
    linkable = rows.where("n > 0 and doc_id is not null")
    classes = linkable.groupBy("set").agg(
        F.min("doc_id").alias("node"), *[F.first(c).alias(c) for c in ("n", "keys", "parity")]
    )
    classes = stored(classes, "classes")

    ranked = _shared_keys(classes)
    links = stored(_confirmed(_with_hubs(ranked, percent), docs, words, percent), "links")
    undecided = _undecided(ranked, connected_components(links), percent)
    links = links.unionByName(_spanning_links(undecided, docs, words, percent))
    components = connected_components(stored(links, "all-links"))
    members = classes.select("set", "node").join(components, "node", "left").select("set", F.coalesce("component", "node").alias("component_id"))
    own = F.when(F.col("n") > 0, F.col("component_id"))
    return (
        rows.select("doc_id", "n", "set")
        .join(members, "set", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce(own, "doc_id").alias("component_id"))
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _shared_keys(classes: DataFrame) -> DataFrame:
    """The classes that share keys with others: these keys as `values`, the rarest first, and how common they are."""
    keys = classes.select("node", F.explode("keys").alias("value"))
    shared = keys.withColumn("size", F.count("*").over(Window.partitionBy("value"))).where("size > 1")
    values = F.sort_array(F.collect_list(F.struct("size", "value")))["value"].alias("values")
    shared = shared.groupBy("node").agg(F.sum("size").alias("weight"), values)
    return stored(classes.select("node", "n", "parity").join(shared, "node"), "ranked")


def _lists(ranked: DataFrame, values: Column, *columns: str) -> DataFrame:
    """The inverted lists: a row for each class, each of these values and each level of its parity tables."""
    rows = ranked.select("node", "n", *columns, values.alias("values"), F.explode("parity").alias("parity"))
    bits = [F.col("parity.bits")[i].alias(p) for i, p in enumerate(PARITY)]
    return rows.select(F.explode("values").alias("value"), F.col("parity.level").alias("level"), "node", "n", *columns, *bits)


def _with_hubs(ranked: DataFrame, percent: int) -> DataFrame:
    """Likely pairs of a class and the most central class of a list, each pair once."""
    lists = _lists(ranked, F.slice("values", 1, HUB_LISTS), "weight")
    hub = F.max(F.struct("weight", "node", "n", *PARITY)).alias("hub")
    hubs = lists.groupBy("value", "level").agg(F.count("*").alias("size"), hub).where("size > 1")
    # Stored, so that the join can split the longest lists.
    hubs = stored(hubs.select("value", "level", "hub.*"), "hubs")
    a, b = lists.alias("a"), hubs.alias("b")
    same_list = (F.col("a.value") == F.col("b.value")) & (F.col("a.level") == F.col("b.level"))
    pairs = a.join(b, same_list & (F.col("a.node") != F.col("b.node")) & _likely("a", "b", percent))
    return pairs.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()


def _undecided(ranked: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Rows (value, node, component, n) of classes that may be similar to one of another component in the list.

    Similar classes meet in many lists. A row carries the values that precede its
    own in ascending order; where those of two rows overlap, the pair has met in
    an earlier list. In the first list of a pair they never overlap.
    """
    known = ranked.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    known = stored(known.drop("weight").withColumn("values", F.sort_array("values")), "known")
    before = lambda i: F.slice("values", F.greatest(i - BEFORE, F.lit(0)) + 1, F.least(i, F.lit(BEFORE)))
    places = F.transform("values", lambda value, i: F.named_struct(F.lit("value"), value, F.lit("before"), before(i)))
    lists = _lists(known, places, "component").withColumns({"before": F.col("value.before"), "value": F.col("value.value")})
    a, b = lists.alias("a"), lists.alias("b")
    same_list = (F.col("a.value") == F.col("b.value")) & (F.col("a.level") == F.col("b.level"))
    apart = F.col("a.component") != F.col("b.component")
    first = ~F.arrays_overlap("a.before", "b.before")
    rows = a.join(b, same_list & apart & _likely("a", "b", percent) & first, "left_semi")
    return stored(rows.groupBy("value", "node").agg(F.min("component").alias("component"), F.max("n").alias("n")), "undecided")


def _spanning_links(undecided: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between similar classes of a list that connect all components which any such link connects.

    A list is cut into blocks, and each two of its blocks meet in a group of their own.
    """
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_CLASSES, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    rows = undecided.join(undecided.groupBy("value").agg(blocks.alias("blocks")), "value")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select(
        "value", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block", "node", "component"
    )
    sets = _sets_of(undecided.select("node"), docs, words).withColumnRenamed("id", "node")

    def linked(group: pa.Table) -> pa.Table:
        x, y, block, node, component = (group[c].to_numpy() for c in ("x", "y", "block", "node", "component"))
        left, right = np.flatnonzero(block == x), np.flatnonzero(block == y)
        similar = similar_sets(group["set"].combine_chunks(), left, right, percent)
        a, b = spanning_links(component, left, right, similar)
        return pa.table({"a": pa.array(node[a], pa.int64()), "b": pa.array(node[b], pa.int64())})

    return rows.join(sets, "node").groupBy("value", "x", "y").applyInArrow(linked, "a bigint, b bigint")


def similar_sets(sets: pa.ListArray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Whether each set of `left` has a Jaccard similarity of `percent` % or more with each of `right`."""
    sizes = pc.list_value_length(sets).to_numpy(zero_copy_only=False).astype(np.int64)
    shingles, owner = sets.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles, kind="stable")
    _, column, count = np.unique(shingles[order], return_inverse=True, return_counts=True)
    often = count > 1  # a shingle of one set alone is shared with none
    owner, column = owner[order][often[column]], (np.cumsum(often) - 1)[column[often[column]]]
    shared = np.zeros((len(left), len(right)), dtype=np.int64)
    for start in range(0, int(often.sum()), STRIP):
        part = slice(*np.searchsorted(column, [start, start + STRIP]))
        holds = np.zeros((len(sets), STRIP), dtype=np.float32)
        holds[owner[part], column[part] - start] = 1
        shared += (holds[left] @ holds[right].T).astype(np.int64)
    return shared * 100 >= (sizes[left][:, None] + sizes[right] - shared) * percent


def spanning_links(component: np.ndarray, left: np.ndarray, right: np.ndarray, similar: np.ndarray) -> tuple[list, list]:
    """Rows a and b of similar pairs, each of which connects components that those before it didn't."""
    component, a, b = component.copy(), [], []
    for row, partners in zip(left, similar):
        partners = right[partners]
        met, at = np.unique(component[partners], return_index=True)
        new = met != component[row]
        a += [row] * int(new.sum())
        b += partners[at[new]].tolist()
        component[np.isin(component, met[new])] = component[row]
    return a, b

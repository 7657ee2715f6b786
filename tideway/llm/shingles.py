"""Near-duplicate documents: a Jaccard join of word-shingle sets with prefix trees.

1. Shingles are hashed, dealt by hash range and counted there. Only the hash ranges move, as packed
   arrays, and only shingles that occur in two or more documents come back. A document in which
   too few of them do cannot link with any other and leaves here; in a large corpus most do.
2. The sets of the rest are ordered by one global order (frequent shingles first, then by hash) and
   stored in prefix trees. A query walks a tree once for all sets that begin alike, adding up the
   overlap, and skips a subtree when the lengths left below it cannot reach the threshold any more.
   Documents meet in a tree by their least shingles under two orders, in groups of bounded size.
3. Links that these groups separate are found exactly: in any two sets that link, some of the rarest
   shingles of the one (the prefix) are also among those of the other. Where sets share such a
   shingle but are not connected yet, those outside the largest connected group are looked up in
   trees that hold all of them.

Defined results: the set of a text with fewer words than a shingle is its whole word sequence; texts
that are null, empty or only white space have an empty set and link with nothing; equal sets always
link. Ids must be unique; other columns take no part; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm import rolling
from tideway.llm.batches import give_back_memory, small_batches
from tideway.llm.components import components
from tideway.session import new_run_dir

WORDS = 5
SIMILARITY = 80  # per cent
RANGE_CHARACTERS = 12 << 20
GROUP_SHINGLES = 1 << 19
TREE_ROWS = 100
ORDERS = 2


def shingle_hashes(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; A to Z count as a to z."""
    plain = b" ".join((text or "").encode().lower().split())
    if not plain:
        return np.empty(0, np.uint64)
    data = np.frombuffer(plain, np.uint8)
    gaps = np.flatnonzero(data == 32)
    starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(data)]
    if len(starts) > words:
        starts, ends = starts[: 1 - words], ends[words - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    return np.unique(rolling.spans(rolling.running(data), starts, ends))


def needed(a: int | np.ndarray, b: int | np.ndarray, similarity: int):
    """Least intersection of sets of these sizes that link: J >= s means (1 + s) * common >= s * (a + b)."""
    return -(-similarity * (a + b) // (100 + similarity))


def set_mark(hashes: np.ndarray) -> int | None:
    """A 64-bit fingerprint that stands for the whole set; none for the empty set."""
    return int(rolling.mix(hashes + np.uint64(len(hashes))).sum(dtype=np.uint64).view(np.int64)) if len(hashes) else None


def set_size_and_mark(text: Column, words: int) -> Column:
    @F.arrow_udf("struct<n_shingles: long, mark: long>")
    def sized(texts: pa.Array) -> pa.Array:
        found = ((len(s), set_mark(s)) for s in (shingle_hashes(t.as_py(), words) for t in texts))
        return pa.array([dict(zip(("n_shingles", "mark"), f)) for f in found], pa.struct([("n_shingles", pa.int64()), ("mark", pa.int64())]))

    return sized(text)


def set_groups(batches: Iterator[pd.DataFrame], words: int) -> Iterator[dict[int, np.ndarray]]:
    """The distinct non-empty sets of the texts, by mark, in groups of about ``GROUP_SHINGLES``."""
    sets, held = {}, 0
    for batch in batches:
        for text in batch["text"]:
            own = shingle_hashes(text, words)
            if len(own) and (mark := set_mark(own)) not in sets:
                sets[mark] = own
                held += len(own)
            if held >= GROUP_SHINGLES:
                yield sets
                sets, held = {}, 0
    if sets:
        yield sets


def shared_shingles(docs: DataFrame, ranges: int, words: int, similarity: int) -> DataFrame:
    """The distinct sets that may link with another one: ``mark``, ``n`` and ``shared``.

    ``n`` is the size of the whole set; ``shared`` holds its shingles that occur in other sets too,
    as packed 64-bit hashes, and ``counts`` in how many sets each occurs. Most frequent come first.
    """
    bits = (ranges - 1).bit_length()

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Packs the sets of a batch of texts into one row for each hash range."""
        for made, sets in enumerate(set_groups(batches, words)):
            sizes = np.array([len(s) for s in sets.values()])
            hashes, owners = np.concatenate([*sets.values()]), np.repeat(np.arange(len(sets)), sizes)
            parts = (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)
            marks, order = np.array([*sets], np.int64), np.argsort(parts, kind="stable")
            rows = []
            for part in np.split(order, np.flatnonzero(np.diff(parts[order])) + 1):
                held, counts = np.unique(owners[part], return_counts=True)
                rows.append((parts[part[0]], hashes[part].tobytes(), marks[held].tobytes(), sizes[held].astype(np.int32).tobytes(), counts.astype(np.int32).tobytes()))
            yield pd.DataFrame(rows, columns=["part", "hashes", "marks", "sizes", "runs"]).assign(
                batch=(TaskContext.get().partitionId() << 32) + made)
        give_back_memory()

    def counted(group: pd.DataFrame) -> pd.DataFrame:
        """Keeps the shingles of one hash range that two or more sets hold, with their counts."""
        give_back_memory()
        group = group.sort_values("batch")
        read = lambda column, kind: np.frombuffer(b"".join(group[column]), kind)
        hashes = read("hashes", np.int64)
        order = np.argsort(hashes, kind="stable")
        again = np.r_[False, hashes[order[1:]] == hashes[order[:-1]], False]
        places = np.sort(order[again[1:] | again[:-1]])  # most shingles occur once and go no further
        run = np.searchsorted(np.cumsum(read("runs", np.int32), dtype=np.int64), places, side="right")
        hashes, marks, sizes = hashes[places], read("marks", np.int64)[run], read("sizes", np.int32)[run]
        batches = group["batch"].to_numpy()[np.searchsorted(np.cumsum([len(h) // 8 for h in group["hashes"]]), places, side="right")]
        order = np.lexsort((batches, marks, hashes))
        h, m = hashes[order], marks[order]
        once = order[np.r_[True, (h[1:] != h[:-1]) | (m[1:] != m[:-1])][: len(h)]]  # equal sets count once, in their first batch
        h = hashes[once]
        starts = np.flatnonzero(np.r_[True, h[1:] != h[:-1]][: len(h)])
        counts = np.repeat(np.diff(np.r_[starts, len(h)]), np.diff(np.r_[starts, len(h)])).astype(np.int32)
        kept, counts = once[counts > 1], counts[counts > 1]
        order = np.lexsort((marks[kept], batches[kept]))
        kept, counts = kept[order], counts[order]
        rows = [(int(batches[kept[at[0]]]), hashes[kept[at]].tobytes(), marks[kept[at]].tobytes(), sizes[kept[at]].tobytes(), counts[at].tobytes())
                for at in np.split(np.arange(len(kept)), np.flatnonzero(np.diff(batches[kept])) + 1) if len(at)]
        return pd.DataFrame(rows, columns=["batch", "hashes", "marks", "sizes", "counts"])

    def gathered(group: pd.DataFrame) -> pd.DataFrame:
        """The sets of one batch with enough shared shingles to link with another set."""
        hashes, marks, sizes, counts = (np.frombuffer(b"".join(group[c]), k) for c, k in (
            ("hashes", np.int64), ("marks", np.int64), ("sizes", np.int32), ("counts", np.int32)))
        order = np.lexsort((hashes, -counts, marks))
        rows = []
        for own in np.split(order, np.flatnonzero(np.diff(marks[order])) + 1):
            n = int(sizes[own[0]])
            if 100 * len(own) >= similarity * n:
                rows.append((int(marks[own[0]]), n, hashes[own].tobytes(), counts[own].tobytes()))
        return pd.DataFrame(rows, columns=["mark", "n", "shared", "counts"])

    packed = "hashes binary, marks binary, sizes binary"
    return (docs.select("text").mapInPandas(dealt, f"part long, {packed}, runs binary, batch long")
            .groupBy("part").applyInPandas(counted, f"batch long, {packed}, counts binary")
            .groupBy("batch").applyInPandas(gathered, "mark long, n long, shared binary, counts binary"))


class PrefixTree:
    """Ordered sets by common beginnings; a node holds the stretch of shingles up to its next branch."""

    def __init__(self, items: list[int], ends: list[int], least: int, longest: int):
        self.items, self.ends, self.least, self.longest = items, ends, least, longest
        self.children: dict[int, PrefixTree] = {}

    def add(self, items: list[int], member: int, size: int) -> None:
        """Stores a set; ``least`` and ``longest`` (below this node) keep bounds for pruning."""
        node = self
        while True:
            node.least = min(node.least, size)
            same = next((k for k, (a, b) in enumerate(zip(node.items, items)) if a != b), min(len(node.items), len(items)))
            node.longest = max(node.longest, len(items))
            if same < len(node.items):  # branch inside the stretch
                tail = PrefixTree(node.items[same:], node.ends, node.least, node.longest - same)
                tail.children, node.items, node.ends = node.children, node.items[:same], []
                node.children = {tail.items[0]: tail}
            items = items[same:]
            if not items:
                node.ends.append(member)
                return
            if items[0] not in node.children:
                node.children[items[0]] = PrefixTree(items, [member], size, len(items))
                return
            node = node.children[items[0]]

    def matches(self, query: set[int], size: int, similarity: int) -> Iterator[tuple[int, int]]:
        """Members whose overlap may suffice, with the overlap."""
        todo = [(self, 0)]
        while todo:
            node, common = todo.pop()
            # All that is left below could be shared; even so the smallest set there must be reached.
            if common + min(node.longest, len(query) - common) < needed(size, node.least, similarity):
                continue
            common += len(query.intersection(node.items))
            for member in node.ends:
                yield member, common
            todo += [(child, common) for child in node.children.values()]


def tree_links(group: pd.DataFrame, similarity: int) -> pd.DataFrame:
    """Links inside a group of sets, each new set joined to the groups it matches."""
    marks, sizes = group["mark"].tolist(), group["n"].tolist()
    tree, owner, links = PrefixTree([], [], 1 << 60, 0), list(range(len(group))), []

    def root(k: int) -> int:
        while owner[k] != k:
            owner[k] = k = owner[owner[k]]
        return k

    for k, shared in enumerate(group["shared"]):
        items = np.frombuffer(shared, np.int64).tolist()
        for other, common in tree.matches(set(items), sizes[k], similarity):
            if common >= needed(sizes[k], sizes[other], similarity) and (a := root(k)) != (b := root(other)):
                owner[max(a, b)] = min(a, b)
                links.append((marks[k], marks[other]))
        tree.add(items, k, sizes[k])
    return pd.DataFrame(links, columns=["a", "b"])


def meeting_links(sets: DataFrame, similarity: int) -> DataFrame:
    """Links found by prefix trees over groups that share their least shingle under some order."""

    def leading(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes = [np.frombuffer(s, np.uint64) for s in batch["shared"]]
            for k in range(ORDERS):
                least = [int(rolling.mix(h ^ np.uint64(k + 1)).min().view(np.int64)) for h in hashes]
                yield batch[["mark", "n", "shared"]].assign(meeting=least)

    meetings = sets.mapInPandas(leading, "mark long, n long, shared binary, meeting long")
    sizes = meetings.groupBy("meeting").agg(F.count("*").alias("size")).where("size > 1")
    chunk = F.pmod(F.xxhash64("mark", "meeting"), F.ceil(F.col("size") / TREE_ROWS))
    return meetings.join(sizes, "meeting").withColumn("tree", F.xxhash64("meeting", chunk)).groupBy("tree").applyInPandas(
        lambda group: tree_links(group, similarity), "a long, b long")


def lookup_links(group: pd.DataFrame, similarity: int) -> pd.DataFrame:
    """A link from each query to every connected group of which it matches a set in the same tree."""
    tree = PrefixTree([], [], 1 << 60, 0)
    members, queries = (group[group["query"] == q] for q in (False, True))
    marks, sizes, groups = members["mark"].tolist(), members["n"].tolist(), members["component_id"].tolist()
    items = lambda shared: np.frombuffer(shared, np.int64).tolist()
    for k, shared in enumerate(members["shared"]):
        tree.add(items(shared), k, sizes[k])
    links = []
    for mark, n, own, shared in queries[["mark", "n", "component_id", "shared"]].itertuples(index=False):
        linked = {own}
        for k, common in tree.matches(set(items(shared)), n, similarity):
            if groups[k] not in linked and common >= needed(n, sizes[k], similarity):
                linked.add(groups[k])
                links.append((mark, marks[k]))
    return pd.DataFrame(links, columns=["a", "b"])


def separated_links(sets: DataFrame, groups: DataFrame, similarity: int) -> DataFrame:
    """Links that connect all groups that any link connects, by the shingles in prefixes.

    Of the groups that share such a shingle, the largest lends its name to a pool; the sets of the
    others that hold the shingle join it, and are looked up among all sets of the pool. Prefix trees
    of bounded size share out the pool.
    """
    spark = sets.sparkSession
    folder = new_run_dir(spark, "separated-sets")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for mark, n, group, size, shared in batch[["mark", "n", "component_id", "size", "shared"]].itertuples(index=False):
                hashes = np.frombuffer(shared, np.int64)
                # The n - len(hashes) shingles of this set alone come first in its prefix, and match nothing.
                length = n + similarity * n // -100 + 1 - (n - len(hashes))
                yield pd.DataFrame({"mark": mark, "component_id": group, "size": size, "shingle": hashes[len(hashes) - length:]})

    grouped = sets.join(groups.withColumnRenamed("id", "mark"), "mark", "left").withColumn("component_id", F.coalesce("component_id", "mark"))
    grouped = written(grouped.join(grouped.groupBy("component_id").agg(F.count("*").alias("size")), "component_id"), "grouped")
    rows = written(grouped.mapInPandas(prefixes, "mark long, component_id long, size long, shingle long"), "prefixes")
    largest = rows.groupBy("shingle").agg(F.max(F.struct("size", "component_id")).alias("top"), F.min(F.struct("size", "component_id")).alias("least"))
    joined = written(rows.join(largest.where("top != least").select("shingle", F.col("top.component_id").alias("pool")), "shingle")
                     .where("component_id != pool").select("pool", "mark").distinct(), "joined")
    shape = (joined.groupBy("pool").agg(F.count("*").alias("queries"))
             .join(grouped.select(F.col("component_id").alias("pool"), "size").distinct(), "pool")
             .select("pool", F.ceil((F.col("size") + F.col("queries")) / TREE_ROWS).alias("chunks"), F.ceil(F.col("queries") / TREE_ROWS).alias("blocks")))
    dealt = lambda parts: F.pmod(F.xxhash64("mark"), F.col(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    columns = ["pool", "mark", "n", "component_id", "shared"]
    queries = joined.join(grouped, "mark").join(shape, "pool")
    members = grouped.withColumn("pool", F.col("component_id")).join(shape, "pool").select(*columns, "chunks", "blocks").union(
        queries.select(*columns, "chunks", "blocks"))
    members = members.select(*columns, F.lit(False).alias("query"), dealt("chunks").alias("chunk"), every("blocks").alias("block"))
    queries = queries.select(*columns, F.lit(True).alias("query"), every("chunks").alias("chunk"), dealt("blocks").alias("block"))
    return members.union(queries).withColumn("tree", F.xxhash64("pool", "chunk", "block")).groupBy("tree").applyInPandas(
        lambda group: lookup_links(group, similarity), "a long, b long")


def near_duplicate_documents(docs: DataFrame, words: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``: the smallest id reachable by links."""
    spark = docs.sparkSession
    small_batches(spark)
    folder = new_run_dir(spark, "shingle-sets")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    sized = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), set_size_and_mark(F.col("text"), words).alias("s"))
                    .select("doc_id", "s.*"), "sizes")
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    sets = written(shared_shingles(docs, max(1, characters // RANGE_CHARACTERS), words, similarity), "shared")
    links = written(meeting_links(sets, similarity), "tree-links")
    links = links.union(written(separated_links(sets, components(links), similarity), "separated-links"))
    classes = written(sized.where("mark is not null").groupBy("mark").agg(F.min("doc_id").alias("first")), "classes")
    for end in ("a", "b"):
        links = links.join(classes.withColumnRenamed("mark", end), end).drop(end).withColumnRenamed("first", end)
    groups = classes.join(components(links).withColumnRenamed("id", "first"), "first", "left").select(
        "mark", F.coalesce("component_id", "first").alias("component_id"))
    return sized.join(groups, "mark", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity 0.8 or more."""
    return near_duplicate_documents(spark.read.parquet(f"{root}/documents.parquet"))

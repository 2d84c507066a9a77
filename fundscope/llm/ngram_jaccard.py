"""Linking documents whose sets of word runs overlap, with a token-group matrix.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.
Documents with equal sets are one *node*. A group's row of the matrix is the union of its
members' tokens: no member can share more tokens with a query than the group does. So a query
only has to be compared with the members of groups whose overlap reaches the least that a
link needs.

1. All nodes of about one size form a group. The matrix tells how many of a node's tokens occur
   in other nodes of each size, which rules out nearly all nodes that have no link at all.
2. The rest are partitioned by similarity: each joins the node that shares most with it and has
   the fewest tokens of its own, if the two link. A group is connected by these links. Nodes that
   may still have links elsewhere then try members of other groups, small groups first.
3. Queries from smaller groups are bounded against the larger ones, and only qualifying groups
   are opened: every member of a fitting size is compared exactly.

The matrix is never in one place. It is dealt out by token, so a node's counts are sums over
partitions, and neither a frequent token nor a large group of copies makes pairs there. Tokens
travel as packed arrays, one row for each slice of documents and partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.llm.packed import PACKED_SUMS, pack_sums, packed_rows, unpack_sums
from fundscope.llm.words import SPACE_SEPARATED, mix, split_words, windows
from fundscope.operators.graph import connected_components
from fundscope.session import materialize

SHINGLE_WORDS = 5
# A link needs SIMILARITY[1] * intersection >= SIMILARITY[0] * union.
SIMILARITY = (75, 100)
# Sizes within a band differ by this factor at most; narrow bands bound better, wide ones cost less.
WIDE, NARROW = 1.08, 1.015
BAND_BITS = 12
FILTER_BITS = 1 << 25  # a fixed size, whatever the number of candidates
BUCKET_TEXT_BYTES = 24 << 20  # text whose tokens one partition of the matrix holds, about
BUCKET_TOKENS = 1 << 19  # the same for candidates, whose tokens are counted
ORDERS = 8  # orders in which nodes of equal rank are tried as leaders
BLOCK_TOKENS = 2_000  # tokens of the members that are compared with a query at a time; a batch holds thousands of such blocks
PACKED = "bucket int, nodes binary, groups binary, sizes binary, ranks binary, counts binary, tokens binary"


def needed(a, b):
    """The smallest intersection with which sets of these sizes link."""
    part, whole = SIMILARITY
    return -(-part * (a + b) // (whole + part))


def near(ratio: float) -> int:
    """How many bands apart two linked sets can be."""
    return int(np.log(SIMILARITY[1] / SIMILARITY[0]) / np.log(ratio)) + 1


def band(size: np.ndarray, ratio: float) -> np.ndarray:
    return np.floor(np.log(np.maximum(size, 1)) / np.log(ratio)).astype(np.int64) + near(ratio)


def smallest_in_band(number: np.ndarray, ratio: float) -> np.ndarray:
    return np.floor(ratio ** np.maximum(number - near(ratio), 0.0) + 1e-9).astype(np.int64)


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of texts: the first row, each text's number of distinct shingles, its node id, and
    all shingles, text by text in ascending order."""
    for words in split_words(column, SPACE_SEPARATED):
        shingles, rows = windows(words, SHINGLE_WORDS)
        order = np.argsort(shingles)
        order = order[np.argsort(rows[order], kind="stable")]
        shingles, rows = shingles[order], rows[order]
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
        shingles, rows = shingles[new], rows[new]
        counts = np.bincount(rows, minlength=len(words.counts))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
        ends = np.cumsum(counts)
        nodes = mix(sums[ends] - sums[ends - counts] + counts.astype(np.uint64))
        yield words.first_row, counts, nodes.view(np.int64), shingles


def _once(nodes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The first text of each node that has tokens."""
    first = np.unique(nodes, return_index=True)[1]
    return np.sort(first[counts[first] > 0])


def _take(tokens: np.ndarray, counts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    keep = np.zeros(len(counts), dtype=bool)
    keep[chosen] = True
    return tokens[np.repeat(keep, counts)]


def _deal(nodes, groups, ranks, counts, tokens, n_buckets: int) -> pa.RecordBatch:
    """Rows of the matrix for each of its partitions: nodes with the tokens that belong there."""
    bucket = ((tokens >> np.uint64(32)) % np.uint64(n_buckets)).astype(np.uint16 if n_buckets < 1 << 16 else np.int64)
    owner = np.repeat(np.arange(len(nodes), dtype=np.int32), counts)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
    small = tokens.astype(np.uint32)
    columns = [[] for _ in range(7)]
    for b in np.flatnonzero(np.diff(edges)):
        at = order[edges[b] : edges[b + 1]]
        held = np.bincount(owner[at], minlength=len(nodes))
        own = np.flatnonzero(held)
        values = (nodes[own], None if groups is None else groups[own], counts[own].astype(np.int32))
        values += (None if ranks is None else ranks[own], held[own].astype(np.int32), small[at])
        for column, value in zip(columns, (int(b), *values)):
            column.append(value if value is None or isinstance(value, int) else value.tobytes())
    types = [pa.int32(), *[pa.binary()] * 6]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[f.split()[0] for f in PACKED.split(", ")])


class Bucket:
    """One partition of the matrix: the tokens that more than one node has, in order, and these nodes.

    The larger the input, the more nodes have a token in a partition, but most share none of theirs there."""

    def __init__(self, table: pa.Table, ratio: float = WIDE):
        self.near = near(ratio)

        def column(name, kind, default=None):
            parts = table[name].to_pylist()
            return default if parts[0] is None else np.concatenate([np.frombuffer(p, kind) for p in parts])

        nodes = column("nodes", np.int64)
        counts, tokens = column("counts", np.int32), column("tokens", np.uint32)
        once = np.sort(np.unique(nodes, return_index=True)[1])  # copies in other slices add nothing
        tokens = _take(tokens, counts, once)
        sizes = column("sizes", np.int32)
        owner = np.repeat(np.arange(len(once), dtype=np.int32), counts[once])
        key = tokens.astype(np.int64) << BAND_BITS | band(sizes[once], ratio)[owner]
        order = np.argsort(key)
        key = key[order]
        token = key >> BAND_BITS
        again = np.zeros(len(key), dtype=bool)
        same = token[1:] == token[:-1]
        again[1:] |= same
        again[:-1] |= same
        self.key, owner = key[again], owner[order[again]]
        sharing = np.zeros(len(once), dtype=bool)
        sharing[owner] = True
        self.owner = (np.cumsum(sharing) - 1)[owner]
        once = once[sharing]
        self.nodes, self.sizes = nodes[once], sizes[once].astype(np.int64)
        self.groups = column("groups", np.int64, nodes)[once]
        self.ranks = column("ranks", np.float64, np.zeros(len(nodes)))[once]

    def elsewhere(self) -> np.ndarray:
        """For each node and each nearby band of sizes: how many of the node's tokens other groups
        have in nodes of that band."""
        out = np.zeros((len(self.nodes), 2 * self.near + 1), np.int32)
        if len(self.key):
            group = self.groups[self.owner]
            rows, starts = np.unique(self.key, return_index=True)
            low, high = np.minimum.reduceat(group, starts), np.maximum.reduceat(group, starts)
            for i in range(out.shape[1]):
                wanted = self.key + (i - self.near)
                at = np.minimum(np.searchsorted(rows, wanted), len(rows) - 1)
                other = (rows[at] == wanted) & ((low[at] != group) | (high[at] != group))
                out[:, i] = np.bincount(self.owner[other], minlength=len(out))
        return out


def _candidates(matrix: DataFrame, n_buckets: int, ratio: float) -> DataFrame:
    """``node`` and ``rank`` of the nodes that share enough tokens with other groups' nodes of some size.
    The rank is the share of the node's tokens that other nodes have, to two digits."""
    apart = near(ratio)
    parts = n_buckets // 4 + 1

    def count(table: pa.Table) -> pa.Table:
        bucket = Bucket(table, ratio)
        found = bucket.elsewhere()
        shared = np.bincount(bucket.owner, minlength=len(found))
        values = np.column_stack([found, shared, bucket.sizes, np.ones(len(found))]).astype(np.int32)
        some = np.flatnonzero(found.any(axis=1))
        return pa.Table.from_batches([pack_sums(bucket.nodes[some], values[some], parts)])

    def qualify(table: pa.Table) -> pa.Table:
        nodes, sums = unpack_sums(packed_rows(table), 2 * apart + 4)
        shared, size = sums[:, -3], (sums[:, -2] / sums[:, -1]).astype(np.int64)  # every partition sent the size
        own = band(size, ratio)
        ok = np.zeros(len(nodes), dtype=bool)
        for i in range(2 * apart + 1):
            least = np.maximum(smallest_in_band(own + i - apart, ratio), -(-SIMILARITY[0] * size // SIMILARITY[1]))
            ok |= sums[:, i] >= needed(size, least)
        return pa.table({"node": nodes[ok], "rank": np.round(shared / size, 2)[ok]})

    counts = matrix.groupBy("bucket").applyInArrow(count, PACKED_SUMS)
    return counts.groupBy("part").applyInArrow(qualify, "node bigint, rank double")


def _matrix(sets: DataFrame, n_buckets: int) -> DataFrame:
    """The matrix of a table of sets (``node, group, rank, tokens``)."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [np.frombuffer(t.as_buffer(), np.uint64) for t in batch["tokens"]]
            if tokens:
                counts = np.array([len(t) for t in tokens])
                yield _deal(
                    batch["node"].to_numpy(), batch["group"].to_numpy(), batch["rank"].to_numpy(), counts, np.concatenate(tokens), n_buckets
                )

    return sets.select("node", "group", "rank", "tokens").mapInArrow(deal, PACKED)


def _node_filter(nodes: DataFrame) -> np.ndarray:
    """A bit for each of ``FILTER_BITS`` values that a node's id can hash to. It lets every given node
    pass and few others, so that few texts move in vain."""
    place = F.shiftrightunsigned("node", 9).bitwiseAND(F.lit(FILTER_BITS - 1))
    words = nodes.select(F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, CAST(node >> 9 & 63 AS INT))").alias("bit"))
    rows = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()  # FILTER_BITS / 64 rows at most
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return out


def _passes(nodes: np.ndarray, flags: np.ndarray) -> np.ndarray:
    place = nodes.view(np.uint64) >> np.uint64(9) & np.uint64(FILTER_BITS - 1)
    return (flags.view(np.uint64)[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _leaders(matrix: DataFrame, most: int) -> DataFrame:
    """``node, leader``: for each node the leaders of most of its shared tokens, if of another group.
    A token's leader is the node of the highest rank among those that have the token."""

    def lead(table: pa.Table) -> pa.Table:
        bucket = Bucket(table)
        # Ties fall differently for each class of tokens, so that a node gets several leaders to try.
        by_rank = np.array([np.lexsort((mix(bucket.nodes.view(np.uint64) ^ np.uint64(i)), -bucket.ranks)) for i in range(ORDERS)])
        place = np.argsort(by_rank, axis=1)
        token = bucket.key >> BAND_BITS
        starts = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]])) if len(token) else np.empty(0, np.int64)
        order = token % ORDERS
        leader = by_rank[order[starts], np.minimum.reduceat(place[order, bucket.owner], starts)] if len(starts) else starts
        leader = np.repeat(leader, np.diff(np.append(starts, len(token))))
        other = bucket.groups[leader] != bucket.groups[bucket.owner]
        pairs, n = np.unique(bucket.owner[other] * len(bucket.nodes) + leader[other], return_counts=True)
        return pa.table({"node": bucket.nodes[pairs // len(bucket.nodes)], "leader": bucket.nodes[pairs % len(bucket.nodes)], "n": n})

    votes = matrix.groupBy("bucket").applyInArrow(lead, "node bigint, leader bigint, n bigint")
    votes = votes.groupBy("node", "leader").agg(F.sum("n").alias("n"))
    best = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("n"), "leader"))
    return votes.withColumn("_best", best).filter(F.col("_best") <= most).select("node", "leader")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``node, leader``) that link."""
    a = sets.select("node", F.col("tokens").alias("a"))
    b = sets.select(F.col("node").alias("leader"), F.col("tokens").alias("b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = []
            for x, y in zip(batch["a"], batch["b"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                ok.append(len(np.intersect1d(x, y, assume_unique=True)) >= needed(len(x), len(y)))
            yield batch.select(["node", "leader"]).filter(pa.array(ok, pa.bool_()))

    return pairs.join(a, "node").join(b, "leader").select("node", "leader", "a", "b").mapInArrow(compare, "node bigint, leader bigint")


def _open_groups(matrix: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between groups: queries from smaller groups against the members of qualifying larger ones."""
    groups = sets.groupBy("group").agg(F.count(F.lit(1)).alias("members"), F.min("n").alias("smallest"))

    # In a matrix whose ranks are the groups' numbers of members.
    def overlap(table: pa.Table) -> pa.Table:
        bucket = Bucket(table)
        numbers, group = np.unique(bucket.groups, return_inverse=True)
        members = np.zeros(len(numbers))
        members[group] = bucket.ranks
        place = np.empty(len(numbers), np.int64)
        place[np.lexsort((numbers, members))] = np.arange(len(numbers))
        by_place = np.argsort(place)
        # The distinct groups of each token, and each node's larger ones among them.
        token = bucket.key >> BAND_BITS
        cells = np.unique(token * len(numbers) + place[group[bucket.owner]])
        own = token * len(numbers) + place[group[bucket.owner]]
        first = np.searchsorted(cells, own, side="right")
        last = np.searchsorted(cells, (token + 1) * len(numbers))
        counts = last - first
        at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        pairs, n = np.unique(np.repeat(bucket.owner, counts) * len(numbers) + cells[at] % len(numbers), return_counts=True)
        return pa.table({"node": bucket.nodes[pairs // len(numbers)], "group": numbers[by_place[pairs % len(numbers)]], "shared": n})

    found = matrix.groupBy("bucket").applyInArrow(overlap, "node bigint, group bigint, shared bigint")
    found = found.groupBy("node", "group").agg(F.sum("shared").alias("shared"))
    part, whole = SIMILARITY
    least = F.greatest(F.col("smallest"), F.col("n") * part / whole)
    queries = (
        found.join(sets.select("node", "n", F.col("tokens").alias("query")), "node")
        .join(groups, "group")
        .filter(F.col("shared") * (part + whole) >= (F.col("n") + least) * part)
        .select("group", "node", "query")
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total, now = [], 0, None
        for batch in batches:
            for group, node, tokens in zip(batch["group"].to_pylist(), batch["node"].to_pylist(), batch["tokens"].to_pylist()):
                if held and (group != now or total > BLOCK_TOKENS):
                    yield _block(now, held)
                    held, total = [], 0
                now = group
                held.append((node, tokens))
                total += len(tokens) // 8
        if held:
            yield _block(now, held)

    members = (
        sets.join(queries.select("group").distinct(), "group", "left_semi")
        .select("group", "node", "tokens")
        .sortWithinPartitions("group")
        .mapInArrow(blocks, "group bigint, nodes binary, counts binary, members binary")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for row in batch.select(["group", "node", "query", "nodes", "counts", "members"]).to_pylist():
                query, tokens = np.frombuffer(row["query"], np.uint64), np.frombuffer(row["members"], np.uint64)
                counts = np.frombuffer(row["counts"], np.int64)
                at = np.minimum(np.searchsorted(query, tokens), len(query) - 1)
                shared = np.add.reduceat((query[at] == tokens).astype(np.int64), np.cumsum(counts) - counts)
                hit = np.flatnonzero(shared >= needed(len(query), counts))[:1]
                links += [(row["group"], row["node"], other) for other in np.frombuffer(row["nodes"], np.int64)[hit].tolist()]
            names = ["group", "node", "leader"]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in range(3)], names=names)

    links = queries.join(members, "group").mapInArrow(compare, "group bigint, node bigint, leader bigint")
    return links.groupBy("group", "node").agg(F.min("leader").alias("leader")).select("node", "leader")  # one joins the two groups


def _block(group: int, held: list) -> pa.RecordBatch:
    nodes = np.array([n for n, _ in held], np.int64).tobytes()
    counts = np.array([len(t) // 8 for _, t in held], np.int64).tobytes()
    values = ((group, pa.int64()), (nodes, pa.binary()), (counts, pa.binary()), (b"".join(t for _, t in held), pa.binary()))
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in values], names=["group", "nodes", "counts", "members"])


def _set_rows(documents: DataFrame, key: str) -> DataFrame:
    """Each document's node and number of shingles."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts, nodes, _ in shingle_sets(batch["text"]):
                ids = batch[key].slice(first, len(counts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(counts, pa.int64()), pa.array(nodes)], names=[key, "n_shingles", "node"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, "text").mapInArrow(digest, f"{key} {kind}, n_shingles bigint, node bigint")


def similar_components(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``, the smallest key among the
    documents that are reachable over links, itself included.

    Documents with equal, non-empty sets are linked. A null or empty text has no shingles and no
    links; its component is its own key. Rows that repeat a key keep their own texts. A document
    with a null key takes part like any other and is never the smallest unless it stands alone.
    """
    texts = documents.select(key, "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = int(max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_TEXT_BYTES + 1))
    rows = materialize(_set_rows(texts, key), "shingle-nodes")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, counts, nodes, shingles in shingle_sets(batch["text"]):
                once = _once(nodes, counts)
                yield _deal(nodes[once], None, None, counts[once], _take(shingles, counts, once), n_buckets)

    candidates = materialize(_candidates(texts.select("text").mapInArrow(deal, PACKED), n_buckets, WIDE), "shingle-candidates")
    flags = documents.sparkSession.sparkContext.broadcast(_node_filter(candidates))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts, nodes, _ in shingle_sets(batch["text"]):
                once = _once(nodes, counts)
                once = once[_passes(nodes[once], flags.value)]
                part = batch["text"].slice(first, len(counts)).take(pa.array(once))
                yield pa.RecordBatch.from_arrays([pa.array(nodes[once]), part], names=["node", "text"])

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts, _, shingles in shingle_sets(batch["text"]):
                own = [t.tobytes() for t in np.split(shingles, np.cumsum(counts)[:-1])]
                part = batch.select(["node", "rank"]).slice(first, len(counts))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(counts, pa.int64()), pa.array(own, pa.binary())], names=["node", "rank", "n", "tokens"])

    chosen = texts.select("text").mapInArrow(keep, "node bigint, text string").join(candidates, "node").dropDuplicates(["node"])
    sets = materialize(
        chosen.select("node", "rank", "text").mapInArrow(tokens, "node bigint, rank double, n bigint, tokens binary"), "shingle-sets"
    )
    n_buckets = int((sets.agg(F.sum("n")).first()[0] or 0) // BUCKET_TOKENS + 1)
    vertices = sets.select(F.col("node").alias("vid"))

    def connect(links: DataFrame) -> DataFrame:
        return connected_components(vertices, links.select(F.col("node").alias("src"), F.col("leader").alias("dst")))

    def unsettled(roots: DataFrame) -> DataFrame:
        """The nodes that still share enough with other groups; only they can have a link that is
        missing. Their rank is their group's number of members."""
        grouped = sets.drop("rank").join(roots.select(F.col("vid").alias("node"), F.col("root").alias("group")), "node")
        left = _candidates(_matrix(grouped.withColumn("rank", F.lit(0.0)), n_buckets), n_buckets, NARROW).select("node")
        grouped = materialize(grouped.join(left, "node", "left_semi"), "shingle-groups")
        return grouped.join(grouped.groupBy("group").agg(F.count(F.lit(1)).cast("double").alias("rank")), "group")

    alone = sets.withColumn("group", F.col("node"))
    links = materialize(_linked(_leaders(_matrix(alone, n_buckets), 2), sets), "shingle-links")
    rest = unsettled(connect(links))
    small_first = _matrix(rest.withColumn("rank", -F.col("rank")), n_buckets)
    links = links.unionByName(materialize(_linked(_leaders(small_first, ORDERS), rest), "shingle-links"))
    roots = connect(links)
    rest = unsettled(roots)
    more = materialize(_open_groups(_matrix(rest, n_buckets), rest), "shingle-links")
    if more.limit(1).count():
        roots = connect(links.unionByName(more))

    smallest = rows.filter("n_shingles > 0").groupBy("node").agg(F.min(key).alias("_least"))
    labelled = smallest.join(roots.withColumnRenamed("vid", "node"), "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = labelled.groupBy("root").agg(F.min("_least").alias("component_id"))
    component = labelled.join(least, "root").select("node", "component_id")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col(key))
    return rows.join(component, "node", "left").select(key, "n_shingles", own.alias("component_id"))

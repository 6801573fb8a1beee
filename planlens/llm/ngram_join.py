"""Near-duplicate documents: a Jaccard self-join on word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of the threshold or more. The join is exact, and works in steps
whose cost follows the candidates, not the pairs of a group:

0. A set with too many shingles that no other set holds has no partner and is
   settled at once. This leaves the sets that share most of what they hold.
1. Their shingles are counted. Those that documents share (a bounded list of the most
   frequent) go last in the order of shingles, by frequency, and the rest stand
   in hash order.
2. Each distinct shingle set offers a prefix of its ordered shingles. Similar
   sets must share a shingle in their prefixes. Where the counts say that a
   prefix meets many candidates, it grows by one to three shingles, and as
   many more must be shared before a pair is verified.
3. Sets that meet in a shared prefix shingle are gathered around one of them,
   in blocks of bounded size, and compared exactly there. Groups over one block
   are settled by further blocks, which hold only the sets that are not yet in
   the group's main component, against all others.
4. Links become classes by connected components. Copies with equal sets count
   as one set throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlens.llm.components import connected_components
from planlens.llm.storage import sized, stored
from planlens.llm.words import Words, mix, sliced_words

SHINGLE_WORDS = 5
#: At most so many shared shingles are put last, the most frequent ones; they are broadcast (9 bytes each).
MAX_FREQUENT = 2_000_000
#: Prefixes lie in the first part of the hash order, where all shingles are counted. Beyond it, those
#: that occur once among COUNTED_AT_ONCE are left out.
COUNTED_PART = 0.25
COUNTED_AT_ONCE = 4_000_000
#: Candidates at which a prefix grows by one shingle; it grows again at each eightfold.
CANDIDATES = 256
MOST_SHARED = 4
#: Sets compared in one task, and sets that every block of a larger group holds.
BLOCK = 1000
HUBS = 16
_HASH_BITS = np.uint64(58)


def _shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 58-bit shingle hashes of each document, and where each document's begin."""
    start, doc = words.windows(SHINGLE_WORDS)
    counts = words.counts
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    values = words.stretch_hash(start, start + SHINGLE_WORDS)
    if len(short):
        first = words.first[short]
        whole = words.stretch_hash(first, first + counts[short])
        at = np.searchsorted(doc, short)
        values, doc = np.insert(values, at, whole), np.insert(doc, at, short)
    values >>= np.uint64(64) - _HASH_BITS
    bounds = np.searchsorted(doc, np.arange(len(counts) + 1))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        values[a:b].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (doc[1:] != doc[:-1])
    return values[new], np.concatenate(([0], np.cumsum(new)))[bounds]


def _set_keys(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each document's whole shingle set."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values))))
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The key and size of each document's shingle set."""
    for batch in batches:
        for at, words in sliced_words(batch.column(1), lower=True):
            values, bounds = _shingle_sets(words)
            yield pa.record_batch(
                [batch.column(0).slice(at, len(bounds) - 1), _set_keys(values, bounds).view(np.int64), np.diff(bounds)],
                names=["doc_id", "node", "n"],
            )


def _first_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles in the first part of the hash order, with their set's key; equal sets of a task count once."""
    done: set[int] = set()
    for batch in batches:
        for _, words in sliced_words(batch.column(0), lower=True):
            values, bounds = _shingle_sets(words)
            keys = _set_keys(values, bounds).view(np.int64)
            fresh = np.zeros(len(keys), dtype=bool)
            for i, key in enumerate(keys.tolist()):
                if key not in done:
                    done.add(key)
                    fresh[i] = True
            size = np.diff(bounds)
            kept = np.repeat(fresh, size) & (values < np.uint64(COUNTED_PART * 2.0 ** int(_HASH_BITS)))
            yield pa.record_batch(
                [values[kept].view(np.int64), np.repeat(keys, size)[kept]], names=["shingle", "node"]
            )


def _with_partners(docs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """One document of each set that may have a partner.

    A set of n shingles shares at least ceil(t * n) with any partner, so it can
    have no more than the rest to itself.
    """
    alone = (
        docs.select("text")
        .mapInArrow(_first_part, "shingle long, node long")
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.max("node").alias("last"))
        .where("node = last")
        .groupBy("node")
        .agg(F.count("*").alias("alone"))
    )
    sets = classes.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("wanted"), F.first("n").alias("n"))
    spare = F.col("n") - F.ceil(F.col("n") * percent / 100 - 1e-9)
    wanted = stored(
        sets.join(alone, "node", "left").where(F.coalesce("alone", F.lit(0)) <= spare).select("wanted"), "candidates"
    )
    return stored(
        docs.join(sized(wanted), F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi"), "candidate-documents"
    )


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (shingle, n) that add up to the number of sets with each shingle."""
    waiting: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        shingle, n = np.unique(np.concatenate(waiting), return_counts=True)
        kept = (n > 1) | (shingle < np.uint64(COUNTED_PART * 2.0 ** int(_HASH_BITS)))
        waiting.clear()
        return pa.record_batch([shingle[kept].view(np.int64), n[kept]], names=["shingle", "n"])

    for batch in batches:
        for _, words in sliced_words(batch.column(0), lower=True):
            waiting.append(_shingle_sets(words)[0])
            if sum(map(len, waiting)) >= COUNTED_AT_ONCE:
                yield counted()
    if waiting:
        yield counted()


class _Order:
    """The global order of shingles: by class of frequency, then by hash."""

    def __init__(self, shingles: np.ndarray, classes: np.ndarray) -> None:
        order = np.argsort(shingles)
        self.shingles, self.classes = shingles[order], classes[order].astype(np.uint64)
        self.seen = np.zeros(1 << 23, dtype=bool)
        self.seen[self.shingles & np.uint64(len(self.seen) - 1)] = True

    def tokens(self, values: np.ndarray) -> np.ndarray:
        """Shingles with their class in the top bits, so that numeric order is the global order."""
        result = values.copy()
        maybe = np.flatnonzero(self.seen[values & np.uint64(len(self.seen) - 1)])
        if len(maybe):
            place = np.minimum(np.searchsorted(self.shingles, values[maybe]), len(self.shingles) - 1)
            found = self.shingles[place] == values[maybe]
            result[maybe[found]] |= self.classes[place[found]] << _HASH_BITS
        return result


def _prefix(tokens: np.ndarray, percent: int) -> tuple[int, int]:
    """Length of a set's prefix and how many shared shingles it asks for.

    A set of n shingles shares at least ceil(t * n) with any partner, so the
    first n - ceil(t * n) + k of them hold at least k shared ones.
    """
    n = len(tokens)
    spare = n - (percent * n + 99) // 100
    met = float(np.exp2((tokens[: spare + 1] >> _HASH_BITS).astype(float)).sum()) - spare
    more = 0 if met < CANDIDATES else 1 + int(np.log2(met / CANDIDATES) / 3)
    shared = min(1 + more, MOST_SHARED, n - spare)
    return spare + shared, shared


def _ordered_sets(batch: pa.RecordBatch, order: _Order) -> Iterator[tuple[int, np.ndarray]]:
    """(set key, ordered shingles) of each document with words."""
    for _, words in sliced_words(batch.column(0), lower=True):
        values, bounds = _shingle_sets(words)
        keys = _set_keys(values, bounds).view(np.int64)
        tokens = order.tokens(values)
        for key, a, b in zip(keys.tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b > a:
                yield key, np.sort(tokens[a:b])


def _links_within(table: pa.Table, percent: int) -> list[tuple[int, int]]:
    """Links that join the similar sets of one block: a tree for each class found."""
    keys = table.column("key").to_numpy()
    sets = [np.frombuffer(x, dtype=np.uint64) for x in table.column("tokens").to_pylist()]
    n = np.array([len(s) for s in sets])
    bounds = [_prefix(s, percent) for s in sets]
    asked = np.array([b[1] for b in bounds])
    shared = _intersections([s[: b[0]] for s, b in zip(sets, bounds, strict=True)])
    candidate = shared >= np.minimum(asked[:, None], asked[None, :])
    np.fill_diagonal(candidate, False)
    rows = np.flatnonzero(candidate.any(axis=1))
    if not len(rows):
        return []
    common = _intersections([sets[i] for i in rows])
    size = n[rows]
    similar = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    similar &= candidate[np.ix_(rows, rows)]
    links, left = [], np.ones(len(rows), dtype=bool)
    for i in range(len(rows)):
        if not left[i]:
            continue
        left[i], reached = False, [i]
        while reached:
            near = np.flatnonzero(similar[reached.pop()] & left)
            left[near] = False
            reached.extend(near.tolist())
            links += [(int(keys[rows[j]]), int(keys[rows[i]])) for j in near]
    return links


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, as products of blocks of an incidence matrix."""
    which = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    token, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = times[column] > 1
    rank = np.cumsum(times > 1) - 1
    which, column = which[often], rank[column[often]]
    order = np.argsort(column, kind="stable")
    which, column = which[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int((times > 1).sum()), 4096):
        a, b = np.searchsorted(column, (first, first + 4096))
        block = np.zeros((len(sets), 4096), dtype=np.float32)
        block[which[a:b], column[a:b] - first] = 1
        total += block @ block.T
    return total.astype(np.int64)


def _blocks_to_links(blocks: DataFrame, percent: int) -> DataFrame:
    """Compare the sets of each (hub, part): ``blocks`` has bundle, hub, part, key, tokens."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        hub, part = table.column("hub").to_numpy(), table.column("part").to_numpy()
        order = np.lexsort((part, hub))
        cuts = np.flatnonzero(np.diff(hub[order]) | np.diff(part[order])) + 1
        links: list[tuple[int, int]] = []
        for group in np.split(order, cuts):
            if len(group) > 1:
                links += _links_within(table.take(pa.array(group)), percent)
        node, other = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"node": node, "other": other})

    return blocks.groupBy("bundle").applyInArrow(compare, "node long, other long")


def _frequent(docs: DataFrame) -> _Order:
    """The shared shingles, down to the frequency class at which they would be over MAX_FREQUENT."""
    counts = stored(
        docs.select("text")
        .mapInArrow(_counts, "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .where("n > 1"),
        "shared-shingles",
    ).withColumn("class", F.floor(F.log2("n")).cast("int"))
    classes = counts.groupBy("class").count().orderBy(F.desc("class")).collect()
    total, lowest = 0, 64
    for row in classes:
        total += row["count"]
        if total > MAX_FREQUENT:
            break
        lowest = row["class"]
    table = counts.where(F.col("class") >= lowest).select("shingle", "class").toArrow()
    return _Order(table.column("shingle").to_numpy().view(np.uint64), np.minimum(table.column("class").to_numpy(), 63))


def near_duplicates(
    docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Class of each document: (doc_id, n_shingles, component_id), one row per input row.

    ``percent`` is the least Jaccard similarity of a link, in hundredths.
    A-Z count as a-z. ``component_id`` is the smallest id that links reach,
    the document's own included. A text of fewer than five words is one
    shingle; null, empty and blank texts have none and link with nothing.
    Rows that repeat an id each get a row. A null id takes part in no class's
    smallest id. Shingles and whole sets are told apart by 58- and 64-bit
    hashes. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    classes = stored(docs.mapInArrow(_classes, "doc_id long, node long, n long"), "shingle-sets")
    candidates = _with_partners(docs, classes, percent)
    order = spark.sparkContext.broadcast(_frequent(candidates))

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            tokens, keys, sizes = [], [], []
            for key, ordered in _ordered_sets(batch, order.value):
                if key not in done:
                    done.add(key)
                    length, _ = _prefix(ordered, percent)
                    tokens.append(ordered[:length])
                    keys.append(key)
                    sizes.append(length)
            if tokens:
                yield pa.record_batch(
                    [np.concatenate(tokens).view(np.int64), np.repeat(np.array(keys, np.int64), sizes)],
                    names=["token", "node"],
                )

    prefixes = stored(candidates.select("text").mapInArrow(offer, "token long, node long"), "prefixes")
    hubs = prefixes.groupBy("token").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last")
    # Joins with written tables, as Spark splits a token or class that many rows share only between plain inputs.
    hubs = stored(hubs.select("token", "hub"), "hubs")
    groups = stored(prefixes.join(hubs, "token").select("hub", "node").distinct(), "candidate-groups")

    def ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(_ordered_sets(batch, order.value))
            yield pa.record_batch(
                [pa.array([k for k, _ in rows], pa.int64()), pa.array([t.tobytes() for _, t in rows], pa.binary())],
                names=["key", "tokens"],
            )

    grouped = stored(groups.select("node").distinct(), "grouped-sets")
    sets = stored(
        candidates.select("text")
        .mapInArrow(ordered, "key long, tokens binary")
        .join(sized(grouped), F.col("key") == F.col("node"), "left_semi"),
        "candidate-sets",
    )
    links = _group_links(groups, sets, percent)
    roots = connected_components(links).withColumnRenamed("root", "class")
    members = classes.join(roots, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("class", "node").alias("class")
    )
    smallest = members.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("smallest"))
    smallest = stored(smallest, "smallest-ids")
    return members.join(smallest, "class", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def with_clusters(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and others) with ``row_key`` and ``cluster``, the smallest key of its near-duplicate class.

    The key is a hash of id and text, so it tells rows apart whose ids are null
    or repeat. Rows that agree in both share a key.
    """
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    others = near_duplicates(keyed, id_column="row_key").where("component_id < doc_id")
    others = others.select(F.col("doc_id").alias("of_key"), F.col("component_id").alias("of_cluster")).distinct()
    found = keyed.join(sized(stored(others, "clusters")), F.col("row_key") == F.col("of_key"), "left")
    return found.withColumn("cluster", F.coalesce("of_cluster", "row_key")).drop("of_key", "of_cluster")


def _small_groups(parted: DataFrame) -> DataFrame:
    """Groups of one block each, bundled so that a task gets about BLOCK sets."""
    tasks = max(1, -(-parted.count() // BLOCK))
    return parted.withColumn("bundle", F.pmod(F.xxhash64("hub"), F.lit(tasks))).withColumn("part", F.lit(0))


def _group_links(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect whatever similar sets meet in a group (hub, node)."""

    def links(blocks: DataFrame) -> DataFrame:
        tokens = sets.withColumnRenamed("key", "node")
        blocks = sized(stored(blocks.select("bundle", "hub", "part", "node"), "blocks"))
        found = tokens.join(blocks, "node").select("bundle", "hub", "part", F.col("node").alias("key"), "tokens")
        return stored(_blocks_to_links(found, percent), "similar-sets")

    sizes = groups.groupBy("hub").agg(F.count("*").alias("size"))
    parted = stored(
        groups.join(sizes, "hub").select("hub", "node", F.ceil(F.col("size") / BLOCK).cast("int").alias("parts")),
        "sized-groups",
    )
    result = links(_small_groups(parted.where("parts = 1")))
    large = parted.where("parts > 1")
    if large.isEmpty():
        return result

    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    bundle = F.xxhash64("hub", "part")
    hubs = large.groupBy("hub", "parts", F.pmod(F.hash("node"), F.lit(HUBS))).agg(F.min("node").alias("node"))
    everywhere = hubs.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = large.withColumn("part", part).unionByName(everywhere.select("hub", "node", "parts", "part")).distinct()
    result = stored(result.unionByName(links(blocks.withColumn("bundle", bundle))), "similar-sets")

    rooted = large.join(connected_components(result), "node", "left").withColumn("root", F.coalesce("root", "node"))
    main = (
        rooted.groupBy("hub", "root").count().groupBy("hub").agg(F.max_by("root", F.struct("count", "root")).alias("main"))
    )
    others = stored(rooted.join(main, "hub").where("root != main").select("hub", "node", "parts"), "other-sets")
    rows = others.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("rows"))
    tiles = (
        others.join(rows, "hub")
        .withColumn("row", F.pmod(F.xxhash64("node"), F.col("rows")).cast("int"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .unionByName(
            large.join(rows, "hub")
            .withColumn("part", part)
            .withColumn("row", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)))
        )
        .select("hub", "node", (F.col("row") * F.col("parts") + F.col("part")).alias("part"))
        .distinct()
    )
    return result.unionByName(links(tiles.withColumn("bundle", bundle)))

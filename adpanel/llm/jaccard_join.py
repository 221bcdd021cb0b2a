"""Link documents whose shingle sets are nearly equal, by a metric-space join.

Two sets link when their Jaccard similarity is at least ``SHARE`` percent.  The join is
exact and never lists the pairs of a group:

1. Documents with equal sets are one point of the space.
2. Regions.  Unrelated texts all lie at distance 1 from each other, so document pivots
   cannot tell them apart.  The first pivots are therefore single shingles, the rarest of
   each document: under any common order of all shingles, two sets of sizes n that link
   share one of their first n - ceil(n * SHARE / 100) + 1.  Rare ones come first, so
   documents that merely quote the same passages fall into no common region.  Only
   shingles of the low part of the hash range are counted and come first by their count;
   the others follow.
3. Regions that share documents are joined recursively.  In large ones, documents become
   pivots: each other document goes to its nearest pivot and, by the triangle inequality,
   to every pivot that is farther by at most twice the linking distance.  Small regions
   are compared set by set.

Defined results: a null or empty text, or one without words, has an empty set and links
with nothing; a text of fewer words than a shingle has one shingle; documents without an
id never stand for others.  Ids are integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpanel.llm.components import components
from adpanel.llm.words import WordArena, batches, ranges
from adpanel.session import new_run_dir

SHARE = 90
WORDS = 3
#: Shingles of one joined region that a task holds at most; larger regions are cut into blocks.
REGION_SHINGLES = 8_000_000
#: Ids of documents with neighbours that are broadcast at most (8 bytes each).
BROADCAST_IDS = 2_000_000
SMALL, PIVOTS = 400, 12
#: Shingles of at least so many documents count as equally frequent.
FREQUENT = 1000


def _hash_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))
    return hashes.view(np.int32), np.full(len(words), 2)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def shingle_sets(arena: WordArena, texts: list[str | None], width: int = WORDS) -> list[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct shingles."""
    values, sizes = arena.lookup([(t or "").encode().lower().split() for t in texts])
    hashes, sets, at = values.view(np.uint64), [], 0
    for n in (sizes // 2).tolist():
        own, at = hashes[at : at + n], at + n
        width_here = min(width, n)
        shingles = np.full(n - width_here + 1 if n else 0, np.uint64(width_here))
        for k in range(width_here):
            shingles = _mix(shingles + own[k : k + len(shingles)])
        sets.append(np.unique(shingles))
    return sets


def pivot_candidates(shingles: np.ndarray, share: int = SHARE) -> tuple[np.ndarray, int]:
    """The shingles of a sorted set that may name its regions, and how many of them,
    the most frequent ones, will not."""
    n = len(shingles)
    needed = n + (-share * n // 100) + 1 if n else 0
    counted = int(np.searchsorted(shingles, np.uint64(min(2 * (100 - share), 99) * (2**64 // 100))))
    return shingles[: max(needed, counted)], max(counted - needed, 0)


class _Links:
    """Components of a list of sets under the linking relation."""

    def __init__(self, sets: list[np.ndarray], share: int = SHARE):
        self.sets, self.share = sets, share
        self.sizes = np.array([len(s) for s in sets])
        self.parent = list(range(len(sets)))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def union(self, i: int, others) -> None:
        for j in others:
            a, b = self.find(i), self.find(int(j))
            self.parent[max(a, b)] = min(a, b)

    def _linked(self, shared: np.ndarray, i: int, members: np.ndarray) -> np.ndarray:
        return 100 * shared >= self.share * (self.sizes[i] + self.sizes[members] - shared)

    def join(self, members: np.ndarray) -> None:
        """Link all members of one region."""
        flat = np.concatenate([self.sets[i] for i in members])
        owner = np.repeat(np.arange(len(members)), self.sizes[members])
        if len(members) > SMALL:
            regions = self._voronoi(members, flat, owner)
            if max(map(len, regions)) < 0.8 * len(members):
                for region in regions:
                    if len(region) > 1:
                        self.join(region)
                return
        order = np.argsort(flat, kind="stable")
        owner_of, (_, starts, counts) = owner[order], np.unique(flat[order], return_index=True, return_counts=True)
        term = np.empty(len(flat), np.int64)
        term[order] = np.repeat(np.arange(len(starts)), counts)
        ends = np.cumsum(self.sizes[members])
        for k in range(len(members) - 1):
            own = term[ends[k] - self.sizes[members[k]] : ends[k]]
            shared = np.bincount(owner_of[ranges(starts[own], counts[own])], minlength=len(members))[k + 1 :]
            self.union(members[k], members[k + 1 :][self._linked(shared, members[k], members[k + 1 :])])

    def _voronoi(self, members, flat, owner) -> list[np.ndarray]:
        """Members by nearest pivot, with those that the triangle inequality
        cannot exclude from another pivot's region."""
        distance = np.empty((PIVOTS, len(members)))
        for row, k in enumerate(np.linspace(0, len(members) - 1, PIVOTS).astype(int)):
            pivot = self.sets[members[k]]
            there = pivot[np.minimum(np.searchsorted(pivot, flat), len(pivot) - 1)] == flat
            shared = np.bincount(owner, there, len(members)).astype(np.int64)
            self.union(members[k], members[self._linked(shared, members[k], members)])
            distance[row] = 1 - shared / (len(pivot) + self.sizes[members] - shared)
        within = distance.min(axis=0) + 2 * (1 - self.share / 100) + 1e-9
        return [members[d <= within] for d in distance]


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _described(docs: DataFrame, id_col: str, text_col: str, width: int, share: int) -> DataFrame:
    """``id``, number of shingles ``n``, ``digest`` of the set (null: empty), ``point``,
    its first 64 bits, and the ``keys`` that may name its regions but for ``spare`` ones.
    Only the first of equal sets in a task carries keys."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arena, seen = WordArena(_hash_words), set()
        for batch in rows:
            row = 0
            for texts in batches(batch.column(1).to_pylist()):
                sets = shingle_sets(arena, texts, width)
                digests = [xxhash.xxh128_digest(s.tobytes()) if len(s) else None for s in sets]
                keys, spares = [], []
                for doc, digest, own in zip(batch.column(0)[row : row + len(texts)].to_pylist(), digests, sets):
                    first = doc is not None and digest is not None and digest not in seen
                    own, spare = pivot_candidates(own if first else own[:0], share)
                    keys.append(own.tobytes())
                    spares.append(spare)
                    if first:
                        seen.add(digest)
                points = [None if d is None else int.from_bytes(d[:8], "little", signed=True) for d in digests]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row : row + len(texts)], pa.array(np.fromiter(map(len, sets), np.int64, len(sets))),
                     pa.array(digests, pa.binary()), pa.array(points, pa.int64()), pa.array(keys, pa.binary()), pa.array(spares, pa.int64())],
                    ["id", "n", "digest", "point", "keys", "spare"])
                row += len(texts)

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        run, "id long, n long, digest binary, point long, keys binary, spare long")


def _starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.empty(0, np.int64)


def _spread(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each key of each point as a row."""
    for batch in rows:
        keys = batch.column(1).to_pylist()
        sizes = np.fromiter((len(k) // 8 for k in keys), np.int64, len(keys))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.frombuffer(b"".join(keys), np.int64)), pa.array(np.repeat(batch.column(0).to_numpy(), sizes))], ["key", "point"])


def _shared_keys(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of several points, with the number of their points up to ``FREQUENT``.
    Rows come sorted; a task holds at most that many rows of a key beside a batch."""
    key, point, frequent = np.empty(0, np.int64), np.empty(0, np.int64), None

    def found(keys, points, counts):
        there = counts > 1
        return pa.RecordBatch.from_arrays([pa.array(points[there]), pa.array(counts[there]), pa.array(keys[there])], ["point", "df", "key"])

    last = None
    for batch in rows:
        new_key, new_point = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if not len(new_key):
            continue
        # Equal sets of several tasks repeat their rows.
        fresh = np.append((new_key[0], new_point[0]) != last, (new_key[1:] != new_key[:-1]) | (new_point[1:] != new_point[:-1]))
        last = (new_key[-1], new_point[-1])
        key, point = np.concatenate([key, new_key[fresh]]), np.concatenate([point, new_point[fresh]])
        if not len(key):
            continue
        starts = _starts(key)
        sizes = np.diff(np.append(starts, len(key)))
        counts = np.minimum(np.repeat(sizes, sizes), FREQUENT)
        if frequent is not None:
            counts[key == frequent] = FREQUENT
        whole = starts[-1]  # the last key may go on in the next batch
        if counts[-1] == FREQUENT:
            frequent, whole = key[-1], len(key)
        yield found(key[:whole], point[:whole], counts[:whole])
        key, point = key[whole:], point[whole:]
    yield found(key, point, np.full(len(key), len(key)))


def _rarest_keys(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys that name regions of each point.  A point's rows come together, by
    count; the first ones, with count 0, hold the number of keys to leave out."""
    held = [np.empty(0, np.int64)] * 3

    def chosen(point, df, key):
        starts = _starts(point)
        sizes = np.diff(np.append(starts, len(point)))
        kept = (df > 0) & (np.arange(len(point)) < np.repeat(starts + sizes - key[starts], sizes))
        return pa.RecordBatch.from_arrays([pa.array(key[kept]), pa.array(point[kept])], ["key", "point"])

    for batch in rows:
        held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
        if len(held[0]):
            whole = _starts(held[0])[-1]
            yield chosen(*(h[:whole] for h in held))
            held = [h[whole:] for h in held]
    yield chosen(*held)


def _first_of_region(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each point with the first one of every region it belongs to."""
    key, head = np.empty(0, np.int64), np.empty(0, np.int64)  # the region that a batch may continue
    for batch in rows:
        keys = np.concatenate([key, batch.column(0).to_numpy()])
        points = np.concatenate([head, batch.column(1).to_numpy()])
        starts = _starts(keys)
        heads = np.repeat(points[starts], np.diff(np.append(starts, len(keys))))
        key, head = keys[-1:], heads[-1:]
        edges = np.unique(np.column_stack([points, heads])[points != heads], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], ["a", "b"])


def _region_edges(placed: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that connect the points of every region."""
    keys = placed.select("point", "keys").mapInArrow(_spread, "key long, point long")
    shared = keys.repartition("key").sortWithinPartitions("key", "point").mapInArrow(_shared_keys, "point long, df long, key long")
    shared = shared.union(placed.select("point", F.lit(0).cast("long"), "spare"))
    named = shared.repartition("point").sortWithinPartitions("point", "df", "key").mapInArrow(_rarest_keys, "key long, point long")
    return named.repartition("key").sortWithinPartitions("key", "point").mapInArrow(_first_of_region, "a long, b long").distinct()


def _resolve(share: int, width: int):
    """Exact components of each run of rows with equal ``region``."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arena = WordArena(_hash_words)

        def linked(ids: list[int], sets: list[np.ndarray]) -> tuple[list[int], list[int]]:
            links = _Links(sets, share)
            links.join(np.arange(len(ids)))
            return ids, [ids[links.find(i)] for i in range(len(ids))]

        region, ids, sets = None, [], []
        for batch in rows:
            found_ids, found = [], []
            for key, doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                if key != region:
                    if len(ids) > 1:
                        a, b = linked(ids, sets)
                        found_ids += a
                        found += b
                    region, ids, sets = key, [], []
                ids.append(doc)
                sets += shingle_sets(arena, [text], width)
            yield pa.RecordBatch.from_arrays([pa.array(found_ids, pa.int64()), pa.array(found, pa.int64())], ["id", "component"])
        if len(ids) > 1:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in linked(ids, sets)], ["id", "component"])

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WORDS, share: int = SHARE,
                    region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every document: the least
    id that links lead to, its own included."""
    described = _stored(_described(docs, id_col, text_col, width, share), "shingle-sets")
    # Equal sets are one point; its least id stands for it.
    points = described.where("digest is not null and id is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("n").alias("n"), F.first("point").alias("point"))
    points = _stored(points, "points")
    coarse = components(_region_edges(described.where(F.octet_length("keys") > 0)), "a", "b")
    coarse = coarse.select(F.col("node").alias("point"), "component")
    members = _stored(coarse.join(points.select("point", F.col("id").alias("node"), "n"), "point").drop("point"), "members")

    # Regions beyond one task's memory are cut into blocks, and each pair of blocks is joined.
    sizes = members.groupBy("component").agg(F.sum("n").alias("n"))
    blocks = F.ceil(2 * F.col("n") / region_shingles).cast("int")
    large = sizes.where(F.col("n") > region_shingles).select("component", blocks.alias("blocks"))
    n_members, n_large = members.count(), large.count()
    if n_large:
        own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        placed = members.join(large, "component", "left").fillna(1, ["blocks"]).withColumn("own", own).withColumn("other", other)
        region = F.concat_ws(":", "component", F.least("own", "other"), F.greatest("own", "other"))
        placed = placed.select("node", region.alias("region"))
    else:
        placed = members.select("node", F.col("component").cast("string").alias("region"))
    placed = F.broadcast(placed) if n_members <= BROADCAST_IDS and not n_large else placed
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    regions = texts.join(placed, F.col("id") == F.col("node")).select("region", "id", "text")
    regions = regions.repartition("region").sortWithinPartitions("region", "id")
    linked = regions.mapInArrow(_resolve(share, width), "id long, component long")
    if n_large:
        linked = components(linked, "id", "component").select(F.col("node").alias("id"), "component")
    else:  # rows that repeat an id come once each
        linked = linked.groupBy("id").agg(F.min("component").alias("component"))

    # Only points with copies or neighbours change the id of a document.
    changed = points.select("digest", "id", "copies").join(linked, "id", "left").where("copies > 1 or component < id")
    changed = changed.select("digest", F.coalesce("component", "id").alias("component"))
    return described.select("id", "n", "digest").join(changed, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WORDS, share: int = SHARE) -> DataFrame:
    """The documents without near duplicates: of each component, one row with the least
    id stays, or one without an id if none has any.  All columns are kept.

    Ids may be missing or repeated, so rows are numbered and compared by number."""
    rows = _stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-rows")
    found = near_duplicates(rows, "__row", text_col, width, share)
    copies = _stored(found.where("component_id < __row").select("__row", "component_id"), "copies")
    members = copies.union(copies.select("component_id", "component_id").distinct())
    members = rows.select("__row", F.col(id_col).alias("id")).join(members, "__row")
    stays = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "__row"))["__row"].alias("stays"))
    gone = members.join(stays, "component_id").where("__row != stays").select("__row")
    return rows.join(gone, "__row", "left_anti").select(*docs.columns)

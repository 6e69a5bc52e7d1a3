"""Documents that share most of their word shingles, found by an exact metric-space join.

A document is the set of its distinct word shingles; two documents link when the
Jaccard distance of their sets is small enough. The join divides the space around
pivots, sends sets near a boundary to every side they may have a partner on, and joins
each region for itself:

1. The first pivots are single shingles, rarest first. A set belongs to the region of its
   first pivot. A linked partner lacks few of a set's shingles, so the set also visits
   the regions of the next few pivots, as many as the partner may lack. At first only the
   shingles with the smallest hashes are dealt out, enough to share some with every partner.
   Regions that share a set are one.
2. Regions with too many sets for a task are divided anew by the same rule, now with
   all shingles of their sets.
3. What is still too large is one crowd of similar sets. Some of them become pivots, each
   set has its home with the nearest one, in rings of equal distance. A set that the main
   pivot does not link already visits every ring that the triangle inequality leaves open:
   its distance to the pivot is at most the link distance away from the ring, and
   at most twice that farther than its own home.
4. A region is joined by an inverted index over its home sets. Each task returns links
   that connect what belongs together, not all pairs.

Defined cases: texts without words have an empty set and are linked with nothing; texts
with fewer words than a shingle have their whole sequence as the only one; equal sets
are one set throughout, whatever the number of copies; a null doc_id names a group only
when all its members have none; an empty table gives an empty result; other columns are
ignored. Shingles are told apart by 64-bit hashes, sets by 128 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.llm.components import components
from atelier.llm.storage import read_table, saved

SHINGLE_WORDS = 5
MIN_PERCENT = 80
SPARE_PERCENT = 5
REGION_SETS = 256
PIVOTS = 8
RINGS = 10
REMEMBERED = 1 << 18
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class WordHashes(dict):
    """Hashes of words, remembered for as long as there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def _mixed(values: np.ndarray, mixer: int) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIXERS[mixer]
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None, hashes: WordHashes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes of a text; words are cut at ASCII white space, A-Z lower-cased."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    each = np.zeros(max(len(words), shingle_words), np.uint64)
    each[: len(words)] = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    found = np.zeros(len(each) - shingle_words + 1, np.uint64)
    for place in range(shingle_words):
        found = _mixed(found + each[place : place + len(found)], 0)
    return np.unique(found)


def _set_key(shingles: np.ndarray) -> tuple[int, int]:
    return tuple(int(_mixed(shingles, mixer).sum(dtype=np.uint64).astype(np.int64)) for mixer in (1, 2))


def _share(percent: int, n: int) -> int:
    """That share of n, rounded up, one at least."""
    return max(1, -(-percent * n // 100))


def document_sets(docs: DataFrame) -> DataFrame:
    """Size and key of every document's set, the shingles that are dealt out first, and how
    many of these it shares with any partner. A set met again in a task brings none."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        for batch in batches:
            rows = []
            for text in batch.column(2):
                shingles = shingle_set(text.as_py(), hashes)
                n, key = len(shingles), _set_key(shingles)
                least = _share(MIN_PERCENT, n)
                dealt = None if key in seen or not n else shingles[: n - least + _share(SPARE_PERCENT, n)].view(np.int64)
                if len(seen) >= REMEMBERED:
                    seen.clear()
                seen.add(key)
                rows.append((n, *key, _share(SPARE_PERCENT, least), dealt))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                ["doc_id", "text_key", "n_shingles", "set", "set2", "need", "shingles"])

    return _texts(docs).mapInArrow(scan, "doc_id long, text_key long, n_shingles long, set long, set2 long, need long, "
                                         "shingles array<long>")


def _texts(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def shingle_regions(sets: DataFrame) -> DataFrame:
    """Divide sets (set, need, shingles), which share at least `need` of these shingles with
    any partner, into (set, region). Sets without any possible partner are left out."""
    each = sets.select("set", "need", F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    shared = each.join(common, "shingle").distinct()
    own = Window.partitionBy("set")
    visits = saved(shared.withColumn("place", F.row_number().over(own.orderBy("holders", "shingle")))
                   .withColumn("total", F.count(F.lit(1)).over(own))
                   .where("place <= total - need + 1").select("shingle", "set"), "region-visits")
    first = visits.groupBy("shingle").agg(F.min("set").alias("first"))
    links = visits.join(first, "shingle").where("set <> first").select(F.col("set").alias("a"), F.col("first").alias("b"))
    found = components(links).select(F.col("node").alias("set"), F.col("root").alias("region"))
    return found.union(found.select(F.col("region").alias("set"), "region").distinct())


def region_members(docs: DataFrame, sets: DataFrame, regions: DataFrame) -> DataFrame:
    """Every different set of a region once, numbered, with all its shingles."""
    wanted = sets.join(regions, "set").select("text_key", "region").distinct()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        for batch in batches:
            rows = []
            for region, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                shingles = shingle_set(text.as_py(), hashes)
                if (key := _set_key(shingles)) not in seen:
                    rows.append((region, *key, shingles.view(np.int64)))
                if len(seen) >= REMEMBERED:
                    seen.clear()
                seen.add(key)
            if rows:
                types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["region", "set", "set2", "shingles"])

    found = _texts(docs).select("text_key", "text").join(wanted, "text_key").select("region", "text").mapInArrow(
        scan, "region long, set long, set2 long, shingles array<long>")
    return saved(found.dropDuplicates(["set", "set2"]).withColumn("number", F.monotonically_increasing_id()), "region-members")


def _distance(own: Column, other: Column) -> Column:
    both = F.size(F.array_intersect(own, other))
    return F.lit(1.0) - both / (F.size(own) + F.size(other) - both)


def pivot_rings(members: DataFrame, region_sets: int = REGION_SETS) -> tuple[DataFrame, DataFrame]:
    """Divide large regions around sets of their own: the links between sets and pivots, and
    the rows to join: cell, number, shingles, whether a set only visits, and whether
    the main pivot's links join it already."""
    reach = 1 - MIN_PERCENT / 100 + 1e-9
    chosen = Window.partitionBy("region").orderBy(F.xxhash64("number"))
    pivots = (members.withColumn("place", F.row_number().over(chosen)).where(F.col("place") <= PIVOTS).groupBy("region")
              .agg(F.sort_array(F.collect_list(F.struct("number", "shingles"))).alias("pivots")))
    placed = saved(members.join(pivots, "region").select(
        "region", "number", "shingles", F.col("pivots.number").alias("pivots"),
        F.transform("pivots", lambda p: _distance(F.col("shingles"), p["shingles"])).alias("away")), "pivot-distances")
    near = placed.select("region", "number", F.posexplode(F.arrays_zip("pivots", "away")).alias("pivot", "to")).where(
        F.col("to.away") <= reach)
    main = (near.groupBy("region", "pivot").count().groupBy("region")
            .agg(F.max_by("pivot", F.struct("count", "pivot")).alias("main")))
    home = F.array_position("away", F.array_min("away")).cast("int") - 1
    homes = placed.join(main, "region").select(
        "region", "number", "shingles", "away", home.alias("home"), F.array_min("away").alias("least"),
        (F.get("away", "main") <= reach).alias("joined"))
    homes = homes.withColumn("ring", F.floor(F.col("least") * RINGS).cast("int"))
    rings = homes.groupBy("region", "home", "ring").agg(F.ceil(F.count(F.lit(1)) / region_sets).cast("int").alias("parts"))
    cell = F.xxhash64("region", "home", "ring", "part").alias("cell")
    part = F.pmod(F.xxhash64("number"), F.col("parts")).cast("int")
    staying = homes.join(rings, ["region", "home", "ring"]).withColumn("part", part).select(
        cell, F.lit(False).alias("visits"), "number", "joined", "shingles")
    there = F.get("away", F.col("home"))
    visiting = (homes.where("not joined").select("region", "number", "shingles", "away", "least").join(rings, "region")
                .where((there <= F.col("least") + 2 * reach) & (there <= (F.col("ring") + 1) / RINGS + reach)
                       & (there >= F.col("ring") / RINGS - reach))
                .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                .select(cell, F.lit(True).alias("visits"), "number", F.lit(False).alias("joined"), "shingles"))
    links = near.select(F.col("number").alias("a"), F.col("to.pivots").alias("b"))
    return links, staying.union(visiting)


class Region:
    """Home sets of one region under an inverted index, with a label for all known to belong together."""

    def __init__(self, numbers: list[int], joined: list[bool], sets: list[np.ndarray]):
        self.numbers, self.sets = np.array(numbers), sets
        self.sizes = np.array(list(map(len, sets)))
        self.labels = np.where(joined, 0, np.arange(1, len(sets) + 1))
        flat = np.concatenate(sets)
        order = np.argsort(flat, kind="stable")
        self._shingles, self._owners = flat[order], np.repeat(np.arange(len(sets)), self.sizes)[order]

    def near(self, shingles: np.ndarray) -> np.ndarray:
        """Places of all home sets that link with a set."""
        low, high = (np.searchsorted(self._shingles, shingles, side) for side in ("left", "right"))
        counts = high - low
        at = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        both = np.bincount(self._owners[at], minlength=len(self.sets))
        return np.flatnonzero(100 * both >= MIN_PERCENT * (self.sizes + len(shingles) - both))

    def links(self, number: int, shingles: np.ndarray, label: int = -1) -> list[tuple[int, int]]:
        """Links from a set to one member of every group that it joins."""
        near = self.near(shingles)
        groups, first = np.unique(self.labels[near], return_index=True)
        self.labels[np.isin(self.labels, groups)] = groups[0] if len(groups) else 0
        return [(number, int(n)) for n, g in zip(self.numbers[near[first]], groups) if g != label and n != number]

    def inner_links(self) -> list[tuple[int, int]]:
        found = []
        for place in np.flatnonzero(self.labels):
            if (self.labels == self.labels[0]).all():
                break
            found += self.links(int(self.numbers[place]), self.sets[place], self.labels[place])
        return found


def region_links(rows: DataFrame) -> DataFrame:
    """Join regions (cell, visits, number, joined, shingles) to links (a, b). Home sets are held
    in memory, visiting ones pass by."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, homes, region = None, [], None
        for batch in batches:
            found = []
            shingles = batch.column(4)
            flat, ends = shingles.flatten().to_numpy(), np.concatenate([[0], np.cumsum(shingles.value_lengths().to_numpy())])
            for i, (new, visits, number, joined) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(4)))):
                if new != cell or (visits and region is None):
                    if homes and region is None:
                        region = Region(*zip(*homes))
                        found += region.inner_links()
                    if new != cell:
                        cell, homes, region = new, [], None
                own = flat[ends[i] : ends[i + 1]]
                if not visits:
                    homes.append((number, joined, own.copy()))
                elif region:
                    found += region.links(number, own)
            yield _link_batch(found)
        if homes and region is None:
            yield _link_batch(Region(*zip(*homes)).inner_links())

    # Rows that a join has dealt by region already would not be dealt again by the same value, and adaptive
    # execution may then spread a region over tasks. A hash of the cell is always dealt anew.
    dealt = (rows.select(F.xxhash64("cell").alias("cell"), "visits", "number", "joined", "shingles")
             .repartition("cell").sortWithinPartitions("cell", "visits"))
    return dealt.mapInArrow(search, "a long, b long")


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([ln[i] for ln in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def _by_size(members: DataFrame, region_sets: int) -> tuple[DataFrame, DataFrame]:
    """Members of regions that one task joins, and of larger ones. Large regions are few, so they are broadcast."""
    large = F.broadcast(members.groupBy("region").count().where(F.col("count") > region_sets).select("region"))
    return members.join(large, "region", "left_anti"), members.join(large, "region", "left_semi")


def set_links(members: DataFrame, region_sets: int = REGION_SETS) -> DataFrame:
    """Links that connect all sets of the regions that can reach each other."""
    small, large = _by_size(members, region_sets)
    joins, links = [small], []
    if not large.isEmpty():
        least = F.greatest(F.lit(1), F.ceil(F.size("shingles") * MIN_PERCENT / 100)).alias("need")
        anew = shingle_regions(large.select(F.col("number").alias("set"), least, "shingles"))
        divided = saved(large.drop("region", "set").join(anew.withColumnRenamed("set", "number"), "number"), "divided-regions")
        small, large = _by_size(divided, region_sets)
        joins.append(small)
    plain = [j.select(F.col("region").alias("cell"), F.lit(False).alias("visits"), "number", F.lit(False).alias("joined"),
                      "shingles") for j in joins]
    if len(joins) > 1 and not large.isEmpty():
        pivot_links, rows = pivot_rings(large, region_sets)
        links.append(pivot_links)
        plain.append(rows)
    for rows in plain:
        links.append(region_links(rows))
    found = links[0]
    for more in links[1:]:
        found = found.union(more)
    return found


def similar_documents(docs: DataFrame, region_sets: int = REGION_SETS) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id that links can reach."""
    sets = saved(document_sets(docs), "document-sets")
    keyed = sets.where("n_shingles > 0")
    members = region_members(docs, keyed, shingle_regions(keyed.where("shingles is not null")))
    roots = components(set_links(members, region_sets))
    grouped = members.select("set", "set2", "number").join(roots, F.col("number") == F.col("node"), "left").select(
        "set", "set2", F.coalesce("root", "number").alias("root"))
    least = keyed.groupBy("set", "set2").agg(F.min("doc_id").alias("least"))
    placed = least.join(grouped, ["set", "set2"], "left")
    named = placed.where("root is not null").groupBy("root").agg(F.min("least").alias("group_least"))
    names = placed.join(named, "root").select("set", "set2", F.col("group_least").alias("component_id")).union(
        placed.where("root is null").select("set", "set2", "least"))
    rows = sets.select("doc_id", "n_shingles", "set", "set2")
    linked = rows.where("n_shingles > 0").join(names, ["set", "set2"])
    alone = rows.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    return linked.select("doc_id", "n_shingles", "component_id").union(alone.select("doc_id", "n_shingles", "component_id"))


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    return similar_documents(read_table(spark, folder, "documents"))

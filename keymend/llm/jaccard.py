"""Exact Jaccard similarity self-join of documents on word shingles, using T-occurrence search.

A document's shingle set holds its distinct sequences of ``width`` words, with ASCII letters lowercased;
a shorter document forms a single shingle. Two documents are linked if the Jaccard similarity of their
sets is at least ``threshold``. Shingles and sets are compared by 64-bit hashes.

Each cell of the shingle index is partitioned into blocks, and a task searches one block's posting
lists with DivideSkip. There is no cap on list length, cell size or matches per document.

Null, empty and blank texts have an empty set and match nothing, not even each other. Long texts are
not truncated. Rows with null or duplicate ids are processed normally; empty input gives empty output.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    struct,
)

from keymend.llm.divide_skip import divide_skip
from keymend.llm.frames import (
    document_key,
    first_document_per_group,
    limit_batch_size,
    materialize_and_clean_shuffles,
)
from keymend.llm.packing import shard_count
from keymend.llm.shingle_index import summarize_shingle_set, build_cell_profiles
from keymend.operators.components import connected_components
from keymend.operators.joins import force_shuffle_join, skew_join
from keymend.sources.workspace import materialize_with_metrics

# Target number of shingles per index shard, and of sets per block of a cell.
SHARD_SIZE = 2_000_000
BLOCK_SIZE = 128

Link = tuple[int, int]


class SetProfile(NamedTuple):
    """A shingle set's entry in a block. Sets with the same ``root`` are known to be connected."""

    key: int
    size: int
    lists: Sequence[int]
    weights: Sequence[int]
    root: int
    asks: bool


def find_near_duplicate_clusters(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its cluster).

    Sets that are known to be connected are not compared again, so a large cluster of near duplicates
    costs about one comparison per member rather than one per pair.
    """
    return _classify(docs, threshold, width, block_size).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep exactly one unmodified row per cluster, choosing the smallest id (nulls last)."""
    representatives = (
        _classify(docs, threshold, width, block_size)
        .filter("is_first")
        .select("document")
    )
    unique_docs = first_document_per_group(docs, [document_key().alias("document")])
    return unique_docs.join(representatives.distinct(), "document", "left_semi").select(
        "row.*"
    )


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    block_size: int = BLOCK_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs (``left_id``, ``right_id``) and a ``doc_id`` to ``representative_id`` mapping.

    Documents with identical shingle sets are represented in the pairs by their smallest id.
    """
    members, profiles = _build_set_index(docs, threshold, width)
    profiles = profiles.withColumn("root", col("key"))
    links = _search_tiles(
        _build_tiles(profiles, profiles, block_size),
        partial(_find_all_links, _to_fraction(threshold)),
    )
    links = links.filter("key < other").select("key", "other").distinct()
    representatives = members.groupBy("key").agg(
        F.min("doc_id").alias("representative_id")
    )
    for endpoint in ("key", "other"):
        links = skew_join(
            links, representatives.toDF(endpoint, f"{endpoint}_id"), endpoint
        )
    pairs = links.selectExpr(
        "least(key_id, other_id) AS left_id", "greatest(key_id, other_id) AS right_id"
    )
    return pairs, skew_join(members, representatives, "key").select(
        "doc_id", "representative_id"
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_set_index(
    docs: DataFrame, threshold: float, width: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row with its shingle set ``key``, and the profiles of the sets that may have a match."""
    limit_batch_size(docs.sparkSession)
    summaries = docs.select(
        "doc_id",
        document_key().alias("document"),
        summarize_shingle_set("text", width).alias("set"),
    )
    # Use the document key for empty sets so that they do not match each other.
    members, metrics = materialize_with_metrics(
        summaries.selectExpr(
            "doc_id",
            "document",
            "set.size AS n_shingles",
            "if(set.size > 0, set.key, document) AS key",
        ),
        shingles=F.sum("n_shingles"),
    )
    num_shards = shard_count(docs.sparkSession, metrics["shingles"] or 0, SHARD_SIZE)
    return members, materialize_and_clean_shuffles(
        build_cell_profiles(docs, width, _to_fraction(threshold), num_shards)
    )


def _classify(
    docs: DataFrame, threshold: float, width: int, block_size: int
) -> DataFrame:
    members, profiles = _build_set_index(docs, threshold, width)
    links = _find_spanning_links(profiles, _to_fraction(threshold), block_size)
    components = connected_components(links.toDF("src", "dst")).selectExpr(
        "node AS key", "component"
    )
    members = skew_join(members, components, "key", "left")
    members = materialize_and_clean_shuffles(
        members.withColumn("component", coalesce("component", "key")).drop("key")
    )
    first_doc = F.min(struct(isnull("doc_id"), "doc_id", "document")).alias("first")
    return skew_join(
        members, members.groupBy("component").agg(first_doc), "component"
    ).selectExpr(
        "doc_id",
        "document",
        "n_shingles",
        "first.doc_id AS component_id",
        "document = first.document AS is_first",
    )


def _find_spanning_links(
    profiles: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Return key pairs that form the same connected components as the full similarity graph.

    Each block is first searched together with its cell's hub, the set with the highest centrality.
    Sets connected to the hub are thereby connected across blocks, so only the remaining sets
    need to be queried against the cell's other blocks.
    """
    cell_stats = profiles.groupBy("cell").agg(
        ceil(count("*") / block_size).alias("blocks"),
        F.max(struct("centrality", "key"))["key"].alias("hub"),
    )
    with_stats = skew_join(profiles, cell_stats, "cell")
    tile_expr = "explode(if(key = hub, sequence(0, blocks - 1), array(pmod(key, blocks)))) AS tile"
    blocks = with_stats.selectExpr("*", tile_expr, "key AS root", "true AS asks")
    root_links = materialize_and_clean_shuffles(
        _search_tiles(blocks, partial(_connect_block, threshold))
    )

    roots = root_links.selectExpr("cell", "key", "other AS root").distinct()
    multi_block = materialize_and_clean_shuffles(
        with_stats.filter("blocks > 1").join(roots, ["cell", "key"]).drop("blocks")
    )
    tiles = _build_tiles(multi_block, multi_block.filter("root <> hub"), block_size)
    return root_links.union(
        _search_tiles(tiles, partial(_connect_remaining_sets, threshold))
    ).select("key", "other")


def _build_tiles(indexed: DataFrame, queries: DataFrame, block_size: int) -> DataFrame:
    """Build one tile for every pair of an indexed block and a query block within each cell."""

    def count_blocks(profiles: DataFrame, count_col: str) -> DataFrame:
        return profiles.groupBy("cell").agg(
            ceil(count("*") / block_size).alias(count_col)
        )

    def assign_tiles(
        profiles: DataFrame, row_expr: str, column_expr: str, is_query: bool
    ) -> DataFrame:
        replicated = skew_join(force_shuffle_join(profiles), grid, "cell").selectExpr(
            "*", row_expr, column_expr
        )
        return replicated.withColumns(
            {"tile": expr("row * columns + column"), "asks": lit(is_query)}
        )

    grid = count_blocks(indexed, "rows").join(count_blocks(queries, "columns"), "cell")
    index_side = assign_tiles(
        indexed,
        "pmod(key, rows) AS row",
        "explode(sequence(0, columns - 1)) AS column",
        False,
    )
    query_side = assign_tiles(
        queries,
        "explode(sequence(0, rows - 1)) AS row",
        "pmod(key, columns) AS column",
        True,
    )
    return index_side.union(query_side)


def _search_tiles(
    tiles: DataFrame, search_tile: Callable[[list[SetProfile]], Iterator[Link]]
) -> DataFrame:
    """Apply ``search_tile`` to the profiles of each (``cell``, ``tile``), sorted by descending centrality."""

    def iter_links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int]]:
        rows = (
            row
            for batch in batches
            for row in zip(*(c.to_numpy(False) for c in batch.columns))
        )
        for (cell, _), tile_rows in groupby(rows, lambda row: row[:2]):
            profiles = [
                SetProfile(*(value.tolist() for value in row[2:])) for row in tile_rows
            ]
            yield from ((cell, *link) for link in search_tile(profiles))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = iter_links(batches)
        while chunk := list(islice(links, 10_000)):
            yield pa.record_batch(
                [pa.array(values, pa.int64()) for values in zip(*chunk)],
                ["cell", "key", "other"],
            )

    sorted_tiles = tiles.repartition("cell", "tile").sortWithinPartitions(
        "cell", "tile", desc("centrality"), desc("key")
    )
    return sorted_tiles.select("cell", "tile", *SetProfile._fields).mapInArrow(
        search_partition, "cell long, key long, other long"
    )


class _BlockIndex:
    """An inverted index over one block's sets, which are assigned ids in insertion order."""

    def __init__(self, threshold: Fraction, profiles: Sequence[SetProfile] = ()):
        self._shared, self._whole = threshold.as_integer_ratio()
        self._profiles: list[SetProfile] = []
        self._lists: dict[int, list[int]] = defaultdict(list)
        self._smallest = 0
        self._parents: dict[int, int] = {}
        self._run_ends: list[int] = []
        for profile in profiles:
            self.add(profile)

    def add(self, profile: SetProfile) -> None:
        for list_id in profile.lists:
            self._lists[list_id].append(len(self._profiles))
        self._smallest = min(self._smallest or profile.size, profile.size)
        self._profiles.append(profile)
        self._run_ends.append(len(self._profiles))

    def unconnected_matches(self, query: SetProfile) -> Iterator[SetProfile]:
        """Lazily yield the sets similar to the query, skipping any already connected to it when reached."""

        def overlap_for_size(size: int) -> int:
            return -(
                -self._shared * (query.size + size) // (self._shared + self._whole)
            )

        def required_overlap(set_id: int) -> int:
            return overlap_for_size(self._profiles[set_id].size)

        shared_lists = (
            entry
            for entry in zip(query.lists, query.weights)
            if entry[0] in self._lists
        )
        posting_lists = [
            (self._lists[list_id], weight) for list_id, weight in shared_lists
        ]
        min_overlap = overlap_for_size(
            max(self._smallest, self._shared * query.size // self._whole)
        )
        matches = divide_skip(
            posting_lists,
            min_overlap,
            required_overlap,
            partial(self._next_apart, query),
        )
        return (self._profiles[set_id] for set_id in matches)

    def connect(self, profile: SetProfile, other: SetProfile) -> None:
        self._parents[self.root(profile)] = self.root(other)

    def root(self, profile: SetProfile) -> int:
        root = profile.root
        while root in self._parents:
            root = self._parents[root]
        return root

    def _next_apart(self, query: SetProfile, set_id: int) -> int:
        """Return the first id >= ``set_id`` not connected to the query, caching the end of the skipped run."""
        end, root = set_id, self.root(query)
        while end < len(self._profiles) and self.root(self._profiles[end]) == root:
            end = self._run_ends[set_id] = self._run_ends[end]
        return end


def _connect_block(threshold: Fraction, profiles: list[SetProfile]) -> Iterator[Link]:
    """Yield each key with its component's root, using the hub's key for the component containing the hub."""
    block, hub = _BlockIndex(threshold), profiles[0]
    for profile in profiles:
        for match in block.unconnected_matches(profile):
            block.connect(profile, match)
        block.add(profile)
    for profile in profiles:
        root = block.root(profile)
        yield profile.key, hub.key if root == block.root(hub) else root


def _connect_remaining_sets(
    threshold: Fraction, profiles: list[SetProfile]
) -> Iterator[Link]:
    indexed = [profile for profile in profiles if not profile.asks]
    block = _BlockIndex(threshold, sorted(indexed, key=lambda profile: profile.root))
    for query in (profile for profile in profiles if profile.asks):
        for match in block.unconnected_matches(query):
            block.connect(query, match)
            yield query.key, match.key


def _find_all_links(threshold: Fraction, profiles: list[SetProfile]) -> Iterator[Link]:
    block = _BlockIndex(
        threshold, [profile for profile in profiles if not profile.asks]
    )
    for query in (profile for profile in profiles if profile.asks):
        yield from (
            (query.key, match.key) for match in block.unconnected_matches(query)
        )

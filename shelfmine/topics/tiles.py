"""Document-term matrices partitioned into tiles, each with a routing table for the rows it shares with other tiles.

Documents are hash-partitioned into tiles and kept whole, so their sums are computed locally. A document is split by
term only if it would fill half a small tile, or if the terms are assigned to `bands`, which splits every document.
Terms and split documents are the *members* that tiles share. A tile lists only the members for which it has a cell, so
the size of the routing tables scales with the corpus.

A pass shuffles one row per routing entry, and a tile's vocabulary grows far more slowly than its cell count. So once
there are enough tiles for reasonable parallelism, tile size grows with the corpus before the number of tiles does.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfmine.operators.ranking import with_global_row_number
from shelfmine.operators.skew import hybrid_broadcast_join, salted_join
from shelfmine.session import SHUFFLE_CLEANUP_SETTINGS, preferring
from shelfmine.topics.bands import term_bands
from shelfmine.topics.bundles import bundle_cells, read_tile_cells
from shelfmine.workspace import materialize

CELLS_PER_TILE = 2_000_000
# Tiles stay small until there are MAX_SMALL_TILES of them. Documents per tile are also capped, as each takes a row.
CELLS_PER_SMALL_TILE = 500_000
MAX_SMALL_TILES = 12
DOCUMENTS_PER_TILE = 200_000
# Minimum tile count for a matrix that needs more than one tile, to increase the parallelism of a pass.
MIN_SPREAD = 8
# Replaces MAX_SMALL_TILES when fitting many models already provides enough parallelism.
MAX_UNSPREAD_TILES = 3
# Target number of tile groups. More are used if a group would exceed the memory limits on tiles or tiles times topics.
TEAMS = 12
MAX_TILES_PER_GROUP = 8
MAX_TILE_TOPICS_PER_GROUP = 160
# Approximate number of cells processed at once, chosen so that their topic vectors fit in the CPU cache.
CELLS_PER_BATCH = 2048
# Approximate cell count of a padded batch of documents, and the maximum size ratio between documents in one batch.
CELLS_PER_STACK = 8000
PADDING = 1.3

DOCUMENTS, TERMS = "documents", "terms"
# Columns that identify a model and locate its tiles, which occupy consecutive partitions starting at ``first_place``.
MODEL_COLUMNS = ["corpus", "topics", "tiles", "first_place"]
TILE_ARRAY_COLUMNS = [
    "documents",
    "terms",
    "counts",
    "lengths",
    "levels",
    "members",
    "owned",
    "private",
]

_TILE_SCHEMA = (
    "corpus long, tiles int, tile int, corpus_documents long, documents array<int>, terms array<int>, "
    "counts array<long>, lengths array<long>, levels array<double>, members array<long>, owned array<boolean>, "
    "private array<boolean>, homes array<int>, holders array<int>, document_names array<string>, "
    "term_names array<string>"
)


@dataclass(frozen=True)
class Tile:
    """An in-memory tile for a model with the given number of ``topics``. Matrices have one row per document or term.

    ``documents``, ``terms`` and ``counts`` hold the sorted cells. ``lengths`` and ``levels`` describe whole documents,
    even split ones. ``members`` holds sorted IDs: first the split documents, which have negative IDs and come first
    among the tile's documents, then the terms. Each member is ``owned`` by exactly one tile, which outputs it, and a
    term is ``private`` if it occurs in no other tile. ``extras`` holds additional array columns requested by a pass.
    """

    documents: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray
    levels: np.ndarray
    members: np.ndarray
    owned: np.ndarray
    private: np.ndarray
    topics: int
    number: int = 0
    extras: Mapping[str, pa.Array] = field(default_factory=dict)

    @classmethod
    def of(cls, row: pa.Table) -> "Tile":
        """Build a tile from one row of `Grid.tiles`."""
        arrays = {
            name: row[name][0].values
            for name in row.column_names
            if pa.types.is_list(row[name].type)
        }
        documents, terms, *other_arrays = (
            arrays.pop(name).to_numpy(zero_copy_only=False)
            for name in TILE_ARRAY_COLUMNS
        )
        topics, tile_id = (row[name][0].as_py() for name in ("topics", "tile"))
        return cls(
            documents.astype(np.intp),
            terms.astype(np.intp),
            *other_arrays,
            topics,
            tile_id,
            arrays,
        )

    @cached_property
    def split(self) -> int:
        """The number of this tile's documents that are split across tiles."""
        return int(np.searchsorted(self.members, 0))

    @cached_property
    def owned_documents(self) -> np.ndarray:
        """A boolean mask of the documents that this tile owns."""
        return np.append(
            self.owned[: self.split], np.ones(len(self.lengths) - self.split, bool)
        )

    @cached_property
    def owned_terms(self) -> np.ndarray:
        """A boolean mask of the terms that this tile owns."""
        return self.owned[self.split :]

    @cached_property
    def levelled(self) -> "Tile":
        """A copy with each document reweighted by its number of distinct terms, preserving the corpus total."""
        return replace(self, counts=self.counts * self.levels[self.documents])

    def expect(
        self, theta: np.ndarray, beta: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Run the E-step, returning expected topic counts by document and by term, and the cells' log-likelihood."""
        by_document = np.zeros_like(theta)
        probabilities = np.empty(len(self.counts))
        for documents, cells in self._document_batches:
            batch_theta = theta[documents]
            batch_beta = beta.take(self.terms[cells], axis=0)
            probabilities[cells] = batch_probs = (batch_beta @ batch_theta[:, :, None])[
                :, :, 0
            ]
            by_document[documents] = (
                batch_theta
                * ((self.counts[cells] / batch_probs)[:, None] @ batch_beta)[:, 0]
            )
        by_term = self.sum_by_term(theta, self.counts / probabilities)
        by_term *= beta
        return by_document, by_term, np.sum(self.counts * np.log(probabilities))

    def sum_by_document(self, term_rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum the rows of each document's terms, weighted by the per-cell ``weights``."""
        return _weighted_sums(
            self._document_batches, len(self.lengths), term_rows, self.terms, weights
        )

    def sum_by_term(self, document_rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum the rows of each term's documents, weighted by the per-cell ``weights``."""
        return _weighted_sums(
            self._term_batches,
            len(self.owned_terms),
            document_rows,
            self.documents,
            weights,
        )

    def whole_documents(
        self, beta: np.ndarray, batch_fraction: float = 0
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield padded batches of the unsplit documents: their indices, their counts, and their terms' ``beta``."""
        for documents, cells, counts in iter_padded_batches(
            np.bincount(self.documents), self.counts, self.split, batch_fraction
        ):
            yield documents, counts, beta.take(self.terms[cells], axis=0)

    @cached_property
    def _document_batches(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return list(_batch_by_cell_count(self.documents))

    @cached_property
    def _term_batches(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return list(_batch_by_cell_count(self.terms))


@dataclass(frozen=True)
class Grid:
    """The ``tiles`` of one or more corpora, with the `TILE_ARRAY_COLUMNS`, ``document_names`` and ``term_names``.

    For each member, ``holders`` is the number of tiles that contain it, and ``homes`` is one of those tiles, chosen
    uniformly. ``state_values`` is the state size of all multi-tile models, at one value per topic and row.
    """

    tiles: DataFrame
    documents: int
    all_tiles: int
    most_tiles: int
    has_split_documents: bool
    partitions: int = 1
    state_values: int = 0

    @contextmanager
    def for_models(self, sizes: Sequence[int | Column]) -> Iterator["Grid"]:
        """Yield the grid that passes run on, with each tile replicated per model size so that models fit in parallel.

        A size may depend on ``corpus_documents``. Tiles stay cached in their partitions, and all other data is
        shuffled to them. Tiles lost with an executor are reloaded from a checkpoint.
        """
        partitions = _get_num_partitions(self.tiles, self.all_tiles * len(sizes))
        replicated = self.tiles.select(
            "*", F.posexplode(F.array(*map(F.lit, sizes))).alias("model", "topics")
        )
        replicated = replicated.withColumn(
            "first_place", _corpus_partition_offset() + F.col("model") * F.col("tiles")
        )
        tiles = _placed(replicated, partitions).persist()
        try:
            num_values = F.sum(
                F.col("topics").cast("long") * (F.size("members") + F.size("lengths"))
            )
            state_values = (
                tiles.filter("tiles > 1").agg(num_values).first()[0]
                if self.most_tiles > 1
                else 0
            )
            yield replace(
                self, tiles=tiles, partitions=partitions, state_values=state_values
            )
        finally:
            tiles.unpersist()

    def by_tile(self, rows: DataFrame) -> GroupedData:
        """Co-partition rows with their tiles and group them by tile. Requires the `MODEL_COLUMNS` and ``tile``."""
        return _placed(rows, self.partitions).groupBy("corpus", "topics", "place")

    def small_and_large(self) -> list["Grid"]:
        """Separate single-tile corpora from any multi-tile ones, so that the former do not wait on the latter."""
        if self.most_tiles == 1:
            return [self]
        small = self.tiles.filter("tiles = 1")
        large = self.tiles.filter("tiles > 1")
        return [replace(self, tiles=small, most_tiles=1), replace(self, tiles=large)]


def build_grid(
    counts: DataFrame,
    group: str | None = None,
    min_documents: int = 1,
    spread: bool = True,
    banded_for: int | None = None,
) -> Grid:
    """Partition ``document, term, n`` counts into tiles, optionally per ``group`` with at least ``min_documents``.

    The layout depends only on the data, not on row order or cluster size, which makes a fit reproducible. There is no
    need to ``spread`` a corpus over `MIN_SPREAD` tiles if many models will be fitted in parallel. For models that are
    unaffected by split documents, pass the number of topics as ``banded_for`` to assign the terms to `bands`.
    """
    counts = counts.select(
        (F.col(group) if group else F.lit(0)).cast("long").alias("corpus"),
        "document",
        "term",
        "n",
    )
    doc_sizes = counts.groupBy("corpus", "document").agg(
        F.count("*").alias("own_cells"), F.sum("n").alias("length")
    )
    shapes = (
        _compute_grid_shapes(doc_sizes, MIN_SPREAD)
        if spread
        else _compute_grid_shapes(doc_sizes, 1, MAX_UNSPREAD_TILES)
    )
    shapes = _pad_to_equal_groups(shapes, banded_for) if banded_for else shapes
    shapes = materialize(
        shapes.withColumn("wanted", F.col("corpus_documents") >= min_documents)
    )
    # Broadcast only the multi-tile corpora, which are few. Cells of any other corpus default to its single tile.
    cells = counts.join(F.broadcast(shapes.filter("tiles > 1")), "corpus", "left")
    cells, shapes = cells.fillna({"tiles": 1, "wanted": True}).filter(
        "wanted"
    ), shapes.filter("wanted")
    aggs = (
        F.sum("corpus_documents"),
        F.sum("tiles"),
        F.max("tiles"),
        F.expr("max(longest) FILTER (WHERE tiles > 1)"),
    )
    num_documents, total_tiles, max_tiles, max_doc_cells = (
        value or 0 for value in shapes.agg(*aggs).first()
    )
    cells_per_chunk = max(_small_tile_size() // 2, 1)
    partitions = _get_num_partitions(counts, total_tiles)

    large_corpora = shapes.filter("tiles > 1")
    doc_sizes = doc_sizes.join(F.broadcast(large_corpora), "corpus", "left_semi")
    split_docs, is_split, chunk_id = doc_sizes.limit(0), F.lit(False), F.lit(0)
    if max_doc_cells > cells_per_chunk:
        split_docs = materialize(doc_sizes.filter(F.col("own_cells") > cells_per_chunk))
        is_split = F.isnotnull("own_cells")
        cells = salted_join(
            cells, split_docs, ["corpus", "document"], ["term"], size="own_cells"
        )
        chunk_id = F.zeroifnull(
            F.pmod(F.xxhash64("term"), F.ceil(F.col("own_cells") / cells_per_chunk))
        )

    def hash_to_bucket(num_buckets: Column) -> Column:
        return F.pmod(
            F.pmod(F.xxhash64("document"), num_buckets) + chunk_id, num_buckets
        )

    tile = hash_to_bucket(F.col("tiles"))
    bands = (
        term_bands(counts, large_corpora, banded_for)
        if banded_for and max_tiles > 1
        else None
    )
    if bands is not None:
        banded = hybrid_broadcast_join(
            cells.filter("tiles > 1"),
            bands,
            ["corpus", "term"],
            ["document"],
            "frequency",
        )
        cells = (
            banded.unionByName(cells.filter("tiles = 1"), allowMissingColumns=True)
            if group
            else banded
        )
        split_docs = doc_sizes
        is_split = is_split | F.isnotnull("band_teams")
        bucket = hash_to_bucket(F.col("band_teams") * F.col("team_size"))
        group_size = F.col("team_size")
        tile = F.coalesce(
            F.col("first_team")
            + F.floor(bucket / group_size)
            + F.col("teams") * (bucket % group_size),
            tile,
        )
    placement_cols = tile.cast("int").alias("tile"), is_split.alias("is_split")
    cells = cells.select(
        "corpus", "tiles", *placement_cols, "document", "term", F.col("n").cast("long")
    )

    def partition_by_tile(rows: DataFrame) -> DataFrame:
        # Re-alias ``corpus`` to avoid ambiguous columns when both sides of a cogroup derive from the same table.
        keys = {"corpus": F.col("corpus"), "first_place": _corpus_partition_offset()}
        return _placed(rows.withColumns(keys), partitions).drop("first_place")

    # Give every tile a row with the shape of its corpus, so that it exists even if no cell is assigned to it.
    metadata = shapes.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    with ExitStack() as stack:
        partitioned = partition_by_tile(
            unbundled := cells.filter("tiles = 1").drop("tiles")
        )
        if max_tiles > 1:
            partitioned = stack.enter_context(
                _cached(partition_by_tile(bundle_cells(cells.filter("tiles > 1"))))
            )
            metadata = metadata.unionByName(
                _build_routing_table(partitioned, split_docs), allowMissingColumns=True
            )
            if group:
                partitioned = partition_by_tile(
                    unbundled.unionByName(
                        partitioned.drop("place"), allowMissingColumns=True
                    )
                )
        cells, metadata = (
            df.groupBy("corpus", "place")
            for df in (partitioned.drop("tile"), partition_by_tile(metadata))
        )
        with preferring(counts.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
            tiles = materialize(
                cells.cogroup(metadata).applyInArrow(_pack_tile, _TILE_SCHEMA)
            )
    return Grid(
        tiles,
        num_documents,
        total_tiles,
        max_tiles or 1,
        max_doc_cells > cells_per_chunk or bands is not None,
    )


def count_tile_groups(tiles: int, topics: int) -> int:
    """Return the number of tile groups for a corpus with ``tiles`` tiles and models of up to ``topics`` topics."""
    group_size = min(-(-tiles // TEAMS), _max_tile_group_size(topics))
    return -(-tiles // group_size)


def iter_padded_batches(
    sizes: np.ndarray, counts: np.ndarray, first: int = 0, batch_fraction: float = 0
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of documents with similar ``sizes``, as document indices, cell indices and ``counts``.

    Documents before index ``first`` are skipped, and the cells must be sorted by document. Short rows are padded by
    repeating their last cell with a count of zero. A batch has about `CELLS_PER_STACK` cells, or ``batch_fraction`` of
    all cells if that is larger.
    """
    starts = np.cumsum(sizes) - sizes
    size_buckets = np.floor(np.log(sizes[first:]) / np.log(PADDING))
    for bucket_docs in (
        first + np.flatnonzero(size_buckets == bucket)
        for bucket in np.unique(size_buckets)
    ):
        offsets = np.arange(sizes[bucket_docs].max())
        batch_size = max(
            max(CELLS_PER_STACK, int(batch_fraction * len(counts)))
            // max(len(offsets), 16),
            1,
        )
        for documents in np.split(
            bucket_docs, range(batch_size, len(bucket_docs), batch_size)
        ):
            cells = starts[documents, None] + np.minimum(
                offsets, sizes[documents, None] - 1
            )
            yield documents, cells, np.where(
                offsets < sizes[documents, None], counts[cells], 0.0
            )


def _batch_by_cell_count(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of keys with equal cell counts, and their cell indices, so that sums become matrix products."""
    # Sorting the keys with the cell index packed into the low bits is several times faster than a stable argsort.
    cells_by_key = np.sort(keys << 32 | np.arange(len(keys))) & 0xFFFFFFFF
    sizes = np.bincount(keys)
    starts = np.cumsum(sizes) - sizes
    keys_by_size = np.argsort(sizes, kind="stable")
    distinct_sizes, boundaries = np.unique(sizes[keys_by_size], return_index=True)
    for size, bucket_keys in zip(
        distinct_sizes.tolist(), np.split(keys_by_size, boundaries[1:])
    ):
        if size:
            batch_size = max(CELLS_PER_BATCH // size, 1)
            for batch_keys in np.split(
                bucket_keys, range(batch_size, len(bucket_keys), batch_size)
            ):
                yield batch_keys, cells_by_key[
                    starts[batch_keys, None] + np.arange(size)
                ]


def _weighted_sums(
    batches: list,
    num_keys: int,
    rows: np.ndarray,
    cell_to_row: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    sums = np.zeros((num_keys, rows.shape[1]))
    for batch_keys, cells in batches:
        sums[batch_keys] = (
            weights[cells][:, None] @ rows.take(cell_to_row[cells], axis=0)
        )[:, 0]
    return sums


def _small_tile_size() -> int:
    return min(CELLS_PER_SMALL_TILE, CELLS_PER_TILE)


def _compute_grid_shapes(
    sizes: DataFrame, min_spread: int, max_small_tiles: int = MAX_SMALL_TILES
) -> DataFrame:
    shapes = sizes.groupBy("corpus").agg(
        F.count("*").alias("corpus_documents"),
        F.max("own_cells").alias("longest"),
        F.sum("own_cells").alias("cells"),
        F.sum("length").alias("words"),
    )
    min_tiles, max_tiles = (
        F.ceil(F.col("cells") / size) for size in (CELLS_PER_TILE, _small_tile_size())
    )
    tiles_for_documents = F.ceil(F.col("corpus_documents") / DOCUMENTS_PER_TILE)
    num_tiles = F.least(
        F.greatest(min_tiles, tiles_for_documents, F.lit(max_small_tiles)), max_tiles
    ).cast("int")
    return shapes.withColumn(
        "tiles",
        F.when(num_tiles > 1, F.greatest(num_tiles, F.lit(min_spread))).otherwise(1),
    )


def _max_tile_group_size(topics: int) -> int:
    return min(MAX_TILES_PER_GROUP, max(MAX_TILE_TOPICS_PER_GROUP // topics, 1))


def _pad_to_equal_groups(shapes: DataFrame, topics: int) -> DataFrame:
    """Add `count_tile_groups` as ``teams``, and round ``tiles`` up so that every group has ``team_size`` tiles."""
    group_size = F.least(
        F.ceil(F.col("tiles") / TEAMS), F.lit(_max_tile_group_size(topics))
    )
    num_groups = F.ceil(F.col("tiles") / group_size)
    return shapes.withColumns(
        {
            "team_size": group_size,
            "teams": num_groups,
            "tiles": (num_groups * group_size).cast("int"),
        }
    )


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _list_member_names(bundles: pa.Table) -> pa.Table:
    """Return one row listing a tile's split documents and one listing its terms."""
    cells = read_tile_cells(bundles)
    split_docs = cells["document"].filter(cells["is_split"]).unique()
    terms = cells["term"].unique()
    names = pa.ListArray.from_arrays(
        [0, len(split_docs), len(split_docs) + len(terms)],
        pa.concat_arrays([split_docs, terms]),
    )
    key = {name: pa.repeat(bundles[name][0], 2) for name in ("corpus", "tile")}
    return pa.table(key | {"side": [DOCUMENTS, TERMS], "names": names})


def _build_routing_table(bundles: DataFrame, split_docs: DataFrame) -> DataFrame:
    """Build ``corpus, tile, member, owned, home, holders`` rows for each tile's terms and split documents.

    Split documents also get their ``own_cells`` and ``length`` from ``split_docs``.
    """
    key = ["corpus", "side", "name"]
    tile = F.col("tile")
    schema = "corpus long, tile int, side string, names array<string>"
    name_lists = bundles.groupBy("corpus", "place").applyInArrow(
        _list_member_names, schema
    )
    tile_members = name_lists.select(
        "corpus", "tile", "side", F.explode("names").alias("name")
    )
    doc_sizes = split_docs.withColumnRenamed("document", "name").withColumn(
        "side", F.lit(DOCUMENTS)
    )
    members = tile_members.unionByName(doc_sizes, allowMissingColumns=True).groupBy(
        *key
    )
    members = members.agg(
        F.sort_array(F.collect_list(tile)).alias("held_by"),
        F.min_by(tile, F.when(tile.isNotNull(), F.xxhash64("name", tile))).alias(
            "home"
        ),
        *(F.max(name).alias(name) for name in ("own_cells", "length")),
    )
    numbered = with_global_row_number(
        members.filter("size(held_by) > 0"),
        ["corpus", "side", F.asc_nulls_last("name")],
        "number",
    )
    member_id = F.col("number") - F.when(F.col("side") == DOCUMENTS, 2**62).otherwise(0)
    routes = numbered.withColumns({"member": member_id, "holders": F.size("held_by")})
    routes = routes.select("*", F.posexplode("held_by").alias("turn", "tile"))
    return routes.withColumn("owned", F.col("turn") == 0).drop(
        "side", "name", "held_by", "number", "turn"
    )


def _get_num_partitions(rows: DataFrame, tiles: int) -> int:
    spark = rows.sparkSession
    default_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return min(tiles or 1, default_partitions)


def _corpus_partition_offset() -> Column:
    return F.pmod(F.hash("corpus"), F.lit(2**29))


def _placed(rows: DataFrame, partitions: int) -> DataFrame:
    """Assign tiles to partitions round-robin, since hash partitioning would leave some empty and overload others."""
    return rows.selectExpr("*", "first_place + tile AS place").repartitionById(
        partitions, "place"
    )


def _pack_tile(arrived: pa.Table, table: pa.Table) -> pa.Table:
    def get_sorted_names(rows: pa.Table, column: str) -> pa.Array:
        return rows[column].unique().sort()

    cells = read_tile_cells(arrived)
    shape = table.filter(table["tiles"].is_valid())
    is_split = cells["is_split"]
    if not len(shape):
        return pa.table({})
    split_docs, whole_docs = (
        cells.select(["document"]).filter(mask)
        for mask in (is_split, pc.invert(is_split))
    )
    names = {
        "document": pa.concat_arrays(
            [
                get_sorted_names(split_docs, "document"),
                get_sorted_names(whole_docs, "document"),
            ]
        ),
        "term": get_sorted_names(cells, "term"),
    }
    documents, terms = (
        pc.index_in(cells[column], value_set=labels).to_numpy()
        for column, labels in names.items()
    )
    order = np.lexsort((terms, documents))
    counts = cells["n"].to_numpy()
    doc_cells = np.bincount(documents)
    lengths = np.bincount(documents, counts).astype(np.int64)
    members = np.arange(len(names["term"]))
    owned = private = np.ones(len(members), bool)
    homes = np.zeros(len(members))
    holders = np.ones(len(members))
    if len(table) > 1:
        routes = table.filter(table["member"].is_valid()).sort_by("member")
        members, owned, homes, holders = (
            routes[name].to_numpy() for name in ("member", "owned", "home", "holders")
        )
        private = holders[members >= 0] == 1
        split_sizes = routes.filter(members < 0)
        doc_cells[: len(split_sizes)], lengths[: len(split_sizes)] = (
            split_sizes["own_cells"].to_numpy(),
            split_sizes["length"].to_numpy(),
        )
    doc_weights = (
        doc_cells / lengths * shape["words"][0].as_py() / shape["cells"][0].as_py()
    )
    sorted_cells = documents[order], terms[order], counts[order]
    arrays = dict(
        zip(
            TILE_ARRAY_COLUMNS,
            (*sorted_cells, lengths, doc_weights, members, owned, private),
        )
    )
    arrays |= {"homes": homes.astype(np.int32), "holders": holders.astype(np.int32)}
    arrays |= {f"{column}_names": labels for column, labels in names.items()}
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.table(
        {name: shape[name] for name in ("corpus", "tiles", "tile", "corpus_documents")}
        | list_columns
    )

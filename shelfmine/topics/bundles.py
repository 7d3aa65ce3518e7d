"""Map-side bundling of document-term matrix cells before they are shuffled to large tiles.

With one row per cell, document and term names are repeated and the rows must be sorted after the shuffle. A bundle
serializes many cells of one tile as Parquet, sorted by term, which takes a fraction of the space.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

# A task flushes its buffered cells into bundles once they reach this many bytes.
MAX_LOOSE_BYTES = 32 << 20

_CELL_SCHEMA = pa.schema(
    {
        "is_split": pa.bool_(),
        "document": pa.string(),
        "term": pa.string(),
        "n": pa.int64(),
    }
)
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "use_dictionary": ["document", "n"],
    "column_encoding": {"term": "DELTA_BYTE_ARRAY"},
    "write_statistics": False,
    "store_schema": False,
}


def bundle_cells(cells: DataFrame) -> DataFrame:
    """Serialize ``corpus, tile, is_split, document, term, n`` rows into ``corpus, tile, bundle`` rows."""
    cells = cells.select("corpus", "tile", *_CELL_SCHEMA.names)
    return cells.mapInArrow(_bundle_batches, "corpus long, tile int, bundle binary")


def read_tile_cells(rows: pa.Table) -> pa.Table:
    """Return a tile's cells, deserializing them if needed. ``rows`` must be either all bundles or all cells."""
    bundles = rows["bundle"].drop_null() if "bundle" in rows.column_names else []
    if not len(bundles):
        return rows if len(rows) else _CELL_SCHEMA.empty_table()
    files = (pq.ParquetFile(pa.BufferReader(bundle.as_buffer())) for bundle in bundles)
    return pa.concat_tables(file.read(use_threads=False) for file in files)


def _bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= MAX_LOOSE_BYTES:
            yield from _serialize_bundles(pa.Table.from_batches(buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from _serialize_bundles(pa.Table.from_batches(buffer))


def _serialize_bundles(cells: pa.Table) -> Iterator[pa.RecordBatch]:
    cells = cells.combine_chunks()
    corpus_ids, tile_ids = (cells[name].to_numpy() for name in ("corpus", "tile"))
    term_ranks = pc.index_in(
        cells["term"], value_set=cells["term"].unique().sort()
    ).to_numpy()
    order = np.lexsort((term_ranks, tile_ids, corpus_ids))
    for row_indices in np.split(
        order, np.flatnonzero(np.diff(corpus_ids[order]) | np.diff(tile_ids[order])) + 1
    ):
        pq.write_table(
            cells.select(_CELL_SCHEMA.names).take(row_indices),
            sink := pa.BufferOutputStream(),
            **_PARQUET_OPTIONS,
        )
        key = cells.select(["corpus", "tile"]).take(row_indices[:1])
        yield from key.append_column(
            "bundle", pa.array([sink.getvalue().to_pybytes()])
        ).to_batches()

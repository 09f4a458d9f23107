"""Approximate nearest-neighbour search over documents by the cosine similarity of their topic mixtures.

Documents are partitioned into cells around centroids, and each is shuffled only to its nearest few cells. The number
of probes depends on the data, so it is calibrated on a sample: the exact neighbours of a few hundred documents are
computed in one pass, and every document probes as many cells as the sample needed to reach the target recall.

The search within each probed cell is exhaustive. Probing is therefore the only source of error at any scale, and the
recall measured on the sample applies to the result.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from topicmill.functions.numeric import TIE_DECIMALS, uniform_hash
from topicmill.functions.predicates import all_not_null
from topicmill.operators.bounds import TooLargeError, create_local_dataframe
from topicmill.operators.centres import (
    MAX_CENTRE_CELLS,
    ClusterStatistics,
    compute_cluster_statistics,
)
from topicmill.operators.cosines import exact_cosine_top_k, l2_normalize
from topicmill.operators.ranking import require_positive, top_per_group
from topicmill.operators.sharding import shard_of
from topicmill.operators.skew import lookup_join
from topicmill.operators.vectors import BLOCK_CELLS, TopicAxis, as_vectors
from topicmill.operators.weights import document_mixes
from topicmill.storage.scratch import materialize

TILE_CELLS = 2**23
"""Approximate limit on documents times topics on each side of a comparison. Larger cells are split into tiles."""

_RANKED_SCHEMA = "document_id long, rank int, neighbor_id long, similarity double"
_CANDIDATE_COLUMNS = ("document_id", "neighbor_ids", "similarities")
_CANDIDATE_SCHEMA = (
    "document_id long, neighbor_ids array<long>, similarities array<double>"
)


def similar_documents(
    states: DataFrame,
    n_neighbours: int = 10,
    recall: float = 0.97,
    n_cells: int | None = None,
    n_measured: int = 500,
) -> DataFrame:
    """Return each document's top ``n_neighbours`` by cosine similarity, with approximately the given ``recall``.

    ``n_cells`` trades cell assignment cost against comparison cost, and defaults to the square root of the document
    count. Centroids are fitted on all documents. Recall is measured on a random sample of ``n_measured`` documents.
    """
    require_positive("n_neighbours", n_neighbours)
    require_positive("n_measured", n_measured)
    k_with_self = n_neighbours + 1
    documents = materialize(
        _with_sampling_keys(
            as_vectors(document_mixes(states), "document_id"), k_with_self
        )
    )
    n_documents, n_candidates = documents.agg(F.count("*"), F.count("lot")).first()
    if n_candidates < 2:
        return create_local_dataframe(states.sparkSession, [], _RANKED_SCHEMA)

    axis = TopicAxis.of(documents.select(F.inline("entries")))
    centroids = _compute_centroids(
        documents, n_candidates, n_cells or math.isqrt(n_candidates), axis, k_with_self
    )
    sample = (
        documents.orderBy(uniform_hash(2, "document_id")).limit(n_measured).toArrow()
    )
    n_probes = _estimate_n_probes(
        sample, documents, axis, centroids, n_neighbours, recall
    )
    assignments = materialize(_assign_cells(documents, axis, centroids, n_probes))
    return _rank_neighbours(
        _search_cells(assignments, axis, k_with_self),
        n_documents * n_probes,
        n_neighbours,
    )


def _with_sampling_keys(vectors: DataFrame, max_duplicates: int) -> DataFrame:
    """Give each candidate a sampling key ``lot`` between 0 and 1, used to select the initial centroids.

    Ties are broken by lowest id, so only the first few documents with an identical vector can be neighbours. The
    remaining duplicates get a null key: they still act as queries, but do not add to any cell's members.
    """
    hashed = vectors.withColumn("mix", F.xxhash64("entries"))
    candidates = top_per_group(
        hashed, ["mix", "entries"], ["document_id"], max_duplicates
    )
    sampling_keys = candidates.select(
        "document_id", uniform_hash(1, "document_id").alias("lot")
    )
    return vectors.join(sampling_keys, "document_id", "left")


def _compute_centroids(
    documents: DataFrame,
    n_candidates: int,
    n_cells: int,
    axis: TopicAxis,
    min_members: int,
) -> np.ndarray:
    """Run one k-means iteration from random candidates and drop cells with too few members to fill a result."""
    min_members = min(min_members, n_candidates)
    # This cap guarantees that at least one cell reaches min_members.
    n_cells = min(n_cells, n_candidates // min_members)
    if n_cells * len(axis) > MAX_CENTRE_CELLS:
        raise TooLargeError(
            f"{n_cells} centres of {len(axis)} topics are too many to broadcast; pass fewer n_cells"
        )
    candidates = documents.filter(all_not_null("lot"))

    def compute_cell_stats(centroids: np.ndarray) -> ClusterStatistics:
        assignments = _assign_cells(candidates, axis, centroids, 1).withColumns(
            {"cell": F.get("cells", 0), "distance": F.lit(0.0)}
        )
        return compute_cluster_statistics(assignments, axis, len(centroids))

    seeds = (
        candidates.filter(F.col("lot") < (2 * n_cells + 50) / n_candidates)
        .orderBy("lot")
        .limit(n_cells)
        .toArrow()
    )
    initial_stats = compute_cell_stats(_unit_vectors(seeds, axis))
    centroids = l2_normalize(initial_stats.means[initial_stats.sizes > 0])
    return centroids[compute_cell_stats(centroids).sizes >= min_members]


def _estimate_n_probes(
    sample: pa.Table,
    documents: DataFrame,
    axis: TopicAxis,
    centroids: np.ndarray,
    n_neighbours: int,
    recall: float,
) -> int:
    """Return the number of cells that the sampled documents must probe to reach the target ``recall``."""
    neighbours = _exact_neighbours(sample, documents, axis, n_neighbours)
    neighbour_cells, _ = exact_cosine_top_k(
        _unit_vectors(neighbours, axis), centroids, 1
    )
    probe_counts = []
    for document_id, vector in zip(
        sample["document_id"].to_numpy(), _unit_vectors(sample, axis)
    ):
        similarities = centroids @ vector
        thresholds = similarities[
            neighbour_cells[neighbours["document_id"].to_numpy() == document_id]
        ]
        probe_counts.extend((similarities >= thresholds).sum(axis=1))
    return int(np.quantile(probe_counts, recall, method="higher"))


def _exact_neighbours(
    sample: pa.Table, documents: DataFrame, axis: TopicAxis, n_neighbours: int
) -> pa.Table:
    """Return ``n_neighbours`` rows per sampled document, each with an exact neighbour's ``entries``."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_k_neighbours(
                sample, pa.Table.from_batches([batch]), axis, n_neighbours + 1
            ).to_batches()

    pairs = F.inline(F.arrays_zip("neighbor_ids", "similarities")).alias(
        "neighbor_id", "similarity"
    )
    candidates = (
        documents.mapInArrow(search_batches, _CANDIDATE_SCHEMA)
        .select("document_id", pairs)
        .filter("neighbor_id != document_id")
    )
    order = [F.round("similarity", TIE_DECIMALS).desc(), "neighbor_id"]
    top = top_per_group(candidates, ["document_id"], order, n_neighbours)
    return (
        documents.withColumnRenamed("document_id", "neighbor_id")
        .join(F.broadcast(top), "neighbor_id")
        .toArrow()
    )


def _assign_cells(
    documents: DataFrame, axis: TopicAxis, centroids: np.ndarray, n_probes: int
) -> DataFrame:
    """Add each document's ``n_probes`` nearest ``cells``. The first is the cell it belongs to."""
    broadcast_centroids = documents.sparkSession.sparkContext.broadcast(centroids)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, mixtures in axis.blocks(batches):
            cells, _ = exact_cosine_top_k(
                l2_normalize(mixtures), broadcast_centroids.value, n_probes
            )
            yield rows.append_column("cells", _to_list_array(cells.astype(np.int32)))

    return documents.mapInArrow(
        assign_batches, f"{documents.schema.toDDL()}, cells array<int>"
    )


def _search_cells(assignments: DataFrame, axis: TopicAxis, k: int) -> DataFrame:
    """Split each cell's queries into tile rows and its members into tile columns, then search each tile."""
    probes = assignments.select(
        "document_id", "entries", "lot", F.posexplode("cells").alias("place", "cell")
    )
    is_member = (F.col("place") == 0) & all_not_null("lot")
    tile_size = max(1, TILE_CELLS // len(axis))
    tile_counts = probes.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_size).alias("n_rows"),
        (F.floor(F.count_if(is_member) / tile_size) + 1).alias("n_columns"),
    )
    with_tile_counts = lookup_join(probes, materialize(tile_counts), ["cell"])

    def group_by_tile(df: DataFrame, hash_dim: str, replicate_dim: str) -> GroupedData:
        bucketed = df.withColumn(
            hash_dim, F.pmod(F.xxhash64("document_id"), F.col(f"n_{hash_dim}s"))
        )
        replicated = bucketed.withColumn(
            replicate_dim,
            F.explode(
                F.sequence(F.lit(0).cast("long"), F.col(f"n_{replicate_dim}s") - 1)
            ),
        )
        columns = ["document_id", "entries", "cell", "row", "column"]
        return (
            replicated.select(columns).toDF(*columns).groupBy("cell", "row", "column")
        )

    def search_tile(queries: pa.Table, members: pa.Table) -> pa.Table:
        return (
            _find_top_k_neighbours(queries, members, axis, k)
            if len(queries) and len(members)
            else pa.table({})
        )

    tiles = group_by_tile(with_tile_counts, "row", "column").cogroup(
        group_by_tile(with_tile_counts.filter(is_member), "column", "row")
    )
    return tiles.applyInArrow(search_tile, _CANDIDATE_SCHEMA)


def _rank_neighbours(
    candidates: DataFrame, total_probes: int, n_neighbours: int
) -> DataFrame:
    """Merge and rank each document's candidates from all probed cells, excluding self-matches."""

    def merge_candidates(table: pa.Table) -> pa.Table:
        document_id = (
            table["document_id"]
            .take(pc.list_parent_indices(table["neighbor_ids"]))
            .to_numpy()
        )
        neighbor_id, similarity = (
            pc.list_flatten(table[name]).to_numpy() for name in _CANDIDATE_COLUMNS[1:]
        )
        order = np.lexsort([neighbor_id, -similarity.round(TIE_DECIMALS), document_id])
        order = order[neighbor_id[order] != document_id[order]]
        rank = np.arange(1, len(order) + 1) - np.searchsorted(
            document_id[order], document_id[order]
        )
        pairs = pa.table(
            {
                "document_id": document_id,
                "neighbor_id": neighbor_id,
                "similarity": similarity,
            }
        )
        in_top_k = rank <= n_neighbours
        return pairs.take(order[in_top_k]).add_column(
            1, "rank", pa.array(rank[in_top_k], pa.int32())
        )

    shard = shard_of(
        math.ceil(total_probes * n_neighbours / BLOCK_CELLS), "document_id"
    )
    return (
        candidates.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(merge_candidates, _RANKED_SCHEMA)
    )


def _find_top_k_neighbours(
    queries: pa.Table, members: pa.Table, axis: TopicAxis, k: int
) -> pa.Table:
    """Return one row per query with its ``k`` nearest members."""
    members = members.sort_by("document_id")
    top_indices, cosines = exact_cosine_top_k(
        _unit_vectors(queries, axis), _unit_vectors(members, axis), k
    )
    neighbor_ids = _to_list_array(members["document_id"].to_numpy()[top_indices])
    return pa.table(
        [queries["document_id"], neighbor_ids, _to_list_array(cosines)],
        names=_CANDIDATE_COLUMNS,
    )


def _unit_vectors(documents: pa.Table, axis: TopicAxis) -> np.ndarray:
    return l2_normalize(axis.dense(documents["entries"].combine_chunks()))


def _to_list_array(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1) * values.shape[1], values.ravel()
    )

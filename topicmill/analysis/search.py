"""Topic-based retrieval: a document can rank highly for a term it does not contain (Wei and Croft, 2006)."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.functions.numeric import TIE_DECIMALS
from topicmill.functions.predicates import all_not_null
from topicmill.functions.text import lower_case
from topicmill.operators.bounds import TooLargeError, collect_bounded
from topicmill.operators.ranking import require_positive, top_per_group
from topicmill.operators.sharding import MIN_SHARDS, apply_to_shards, shard_of
from topicmill.operators.skew import lookup_join
from topicmill.operators.vectors import MAX_TOPICS, TopicAxis, as_vectors
from topicmill.operators.weights import DOCUMENT_TOPIC, document_mixes
from topicmill.storage.scratch import materialize

MAX_SEARCH_TERMS = 10_000
"""Maximum number of in-vocabulary terms per query, since a single task holds them all in memory."""

TILE_CELLS = 2**22
"""Approximate limit on documents (or search terms) times topics on each side of a tile."""

_SCORES_SCHEMA = "search_id long, document_id long, score double"


def topic_search(
    states: DataFrame,
    search_terms: DataFrame,
    n_documents: int = 20,
    beta: float = 0.01,
) -> DataFrame:
    """Rank documents by the likelihood of each query's in-vocabulary terms under their topic mixture, ignoring case.

    Query blocks are paired with document shards in tiles of bounded size. Each tile is scored by matrix multiplication
    and emits only its local top results. The execution plan is the same for any number of queries.
    """
    require_positive("n_documents", n_documents)
    valid_rows = states.filter(all_not_null(*DOCUMENT_TOPIC, "token"))
    token_counts = (
        valid_rows.groupBy("token", "topic_id")
        .count()
        .withColumn("word", lower_case("token"))
    )
    word_counts = materialize(
        token_counts.groupBy("word", "topic_id").agg(F.sum("count").alias("weight"))
    )

    vocab_size = word_counts.agg(F.count_distinct("word")).scalar()
    smoothed_totals = (
        word_counts.groupBy("topic_id")
        .agg(F.sum("weight").alias("n"))
        .select("topic_id", F.col("n") + beta * vocab_size)
    )
    normalizers = dict(collect_bounded(smoothed_totals, MAX_TOPICS, "topics"))
    axis = TopicAxis.from_ids(normalizers)

    terms = search_terms.select(
        "search_id", lower_case("word").alias("word")
    ).distinct()
    terms = materialize(
        lookup_join(terms, as_vectors(word_counts, "word"), ["word"]).withColumnRenamed(
            "entries", "counts"
        )
    )
    length_stats = (
        terms.groupBy("search_id").count().agg(F.sum("count"), F.max("count"))
    )
    n_terms, max_query_length = (value or 0 for value in length_stats.first())
    if max_query_length > MAX_SEARCH_TERMS:
        raise TooLargeError(f"a search has more than {MAX_SEARCH_TERMS} known words")

    vectors = materialize(as_vectors(document_mixes(valid_rows), "document_id"))
    n_blocks = max(math.ceil(n_terms * len(axis) / TILE_CELLS), 1)
    n_shards = max(math.ceil(vectors.count() * len(axis) / TILE_CELLS), MIN_SHARDS)

    def replicate_to_tiles(
        df: DataFrame, first_tile: Column, n_replicas: int, stride: int
    ) -> DataFrame:
        return df.withColumn(
            "shard",
            F.explode(
                F.sequence(
                    first_tile, first_tile + (n_replicas - 1) * stride, F.lit(stride)
                )
            ),
        )

    score_tile = partial(
        _top_k_scores,
        axis,
        np.array([normalizers[topic] for topic in axis.ids]),
        beta,
        n_documents,
    )
    documents = replicate_to_tiles(
        vectors, shard_of(n_shards, "document_id"), n_blocks, n_shards
    )
    queries = replicate_to_tiles(
        terms, shard_of(n_blocks, "search_id") * n_shards, n_shards, 1
    )
    scores = apply_to_shards(
        documents, queries, n_shards * n_blocks, score_tile, _SCORES_SCHEMA
    )
    order = [F.round("score", TIE_DECIMALS).desc(), "document_id"]
    top = top_per_group(scores, ["search_id"], order, n_documents)
    return top.select("search_id", "rank", "document_id", "score")


def _top_k_scores(
    axis: TopicAxis,
    normalizers: np.ndarray,
    beta: float,
    k: int,
    documents: pa.Table,
    terms: pa.Table,
) -> pa.Table:
    """Return the ``k`` highest-scoring documents for each query in a tile."""
    if not len(documents) or not len(terms):
        return pa.table({})
    documents = documents.sort_by("document_id")
    terms = terms.sort_by("word").sort_by("search_id")
    mixtures = axis.dense(documents["entries"].combine_chunks())
    counts = terms["counts"].combine_chunks()
    search_ids, term_to_query = np.unique(
        terms["search_id"].to_numpy(), return_inverse=True
    )

    batch_size = max(TILE_CELLS // max(mixtures.shape), 1)
    results = []
    for batch_start in range(0, len(search_ids), batch_size):
        batch_ids = search_ids[batch_start : batch_start + batch_size]
        scores = np.zeros((len(batch_ids), len(mixtures)))
        start, stop = np.searchsorted(
            term_to_query, [batch_start, batch_start + batch_size]
        )
        for term_slice in (
            slice(offset, min(offset + batch_size, stop))
            for offset in range(start, stop, batch_size)
        ):
            query_indices, query_starts = np.unique(
                term_to_query[term_slice] - batch_start, return_index=True
            )
            scores[query_indices] += np.add.reduceat(
                np.log(
                    (axis.dense(counts[term_slice]) + beta) / normalizers @ mixtures.T
                ),
                query_starts,
            )
        top_indices = np.argsort(-scores.round(TIE_DECIMALS), kind="stable")[:, :k]
        top_columns = (
            documents["document_id"].to_numpy()[top_indices].ravel(),
            np.take_along_axis(scores, top_indices, axis=1).ravel(),
        )
        results.append(
            pa.table(
                [np.repeat(batch_ids, top_indices.shape[1]), *top_columns],
                ["search_id", "document_id", "score"],
            )
        )
    return pa.concat_tables(results)

"""A unigram language model with add-one smoothing, used as a baseline for stronger models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.batches import NOT_SPACE, find_words
from topicmill.llm.rows import ROW_KEY_COLUMNS
from topicmill.llm.scoring import Tokenizer, count_units, sum_scores
from topicmill.storage.scratch import stage


def unigram_scores(docs: DataFrame, is_train: Column) -> DataFrame:
    """Score documents with a unigram model trained on the rows where ``is_train`` is true.

    Returns ``row_id, row_hash, n_tokens, n_known, train_tokens, base_score``, for use with
    :func:`topicmill.llm.rows.join_row_results`.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. The score is the sum of
    ``log10((c + 1) / (N + V + 1))`` over tokens, where ``c`` is the token's training count, ``N`` is the total number
    of training tokens and ``V`` is the training vocabulary size.

    A null text yields only the end token. Duplicate rows each count in training. With no training data, scores are 0.
    """
    tokenizer = Tokenizer("binary", _tokenize)
    counts = stage(count_units(docs, tokenizer, is_train), "words")
    n_train_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)
    ).first()
    model = counts.withColumn(
        "score", F.log10((F.col("n") + 1) / (n_train_tokens + vocab_size + 1))
    )
    return sum_scores(docs, tokenizer, model).select(
        *ROW_KEY_COLUMNS,
        F.col("n_units").alias("n_tokens"),
        "n_known",
        F.lit(n_train_tokens).cast("long").alias("train_tokens"),
        F.col("score").alias("base_score"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the tokens and per-text offsets. The end token is the empty string, which cannot collide with a word."""
    words = find_words(texts, lower=True)
    lengths = np.insert(words.stops - words.starts, words.bounds[1:], 0)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    token_bytes = words.data[NOT_SPACE[words.data]]
    tokens = pa.Array.from_buffers(
        pa.large_binary(),
        len(lengths),
        [None, *map(pa.py_buffer, (offsets, token_bytes))],
    )
    return tokens.cast(texts.type), words.bounds + np.arange(len(words.bounds))

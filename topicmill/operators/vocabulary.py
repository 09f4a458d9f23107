"""Build id-to-word dictionaries and assign new ids to words.

Both depend on first occurrence. DataFrames are unordered, so row order is defined by ``state_id``, then ``row_id``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.predicates import all_not_null
from topicmill.operators.numbering import with_ordinal
from topicmill.operators.skew import lookup_join
from topicmill.operators.weights import MIN_WEIGHT, normalize_and_prune

ROW_ORDER = ("state_id", "row_id")


def get_first_token_occurrences(
    states: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the ``token`` (even if null), ``state_id`` and ``row_id`` of the first occurrence of each ``token_id``."""
    # Pre-aggregate by spelling: this needs only an integer minimum, so Spark uses a hash aggregate instead of a sort.
    spellings = _aggregate_occurrences(
        states.filter(all_not_null("token_id")), "token_id", "token"
    )
    first_occurrences = spellings.groupBy(*within, "token_id").agg(
        F.min(F.struct(*ROW_ORDER, "token")).alias("first")
    )
    return first_occurrences.select(
        "token_id", "first.token", "first.state_id", "first.row_id"
    )


def as_dictionary(vocab: DataFrame) -> DataFrame:
    """Select the columns of a bundle's dictionary. ``dfs`` is a placeholder the schema requires and is always 0."""
    return vocab.select("token_id", "token", F.lit(0).cast("long").alias("dfs"))


def dictionary(states: DataFrame) -> DataFrame:
    """Build a dictionary across all states, using the first occurrence when an id has conflicting words."""
    return as_dictionary(get_first_token_occurrences(states))


def find_new_entries(vocab: DataFrame, existing_vocab: DataFrame) -> DataFrame:
    """Return the entries of ``vocab`` whose ``token_id`` is not in ``existing_vocab``."""
    return vocab.join(existing_vocab.select("token_id"), "token_id", "left_anti")


def with_tokens(df: DataFrame, vocab: DataFrame) -> DataFrame:
    """Left join ``token`` onto a report with few rows per ``token_id``. Unmatched ids get null."""
    return df.join(vocab.select("token_id", "token"), "token_id", "left")


def label_tokens(df: DataFrame, vocab: DataFrame) -> DataFrame:
    """Add ``token`` from a stored dictionary using a skew-resistant join. An id without a word gets ``""``."""
    labelled_df = lookup_join(
        df, vocab.select("token_id", "token"), ["token_id"], "left"
    )
    return labelled_df.select(
        *df.columns, F.coalesce("token", F.lit("")).alias("token")
    )


def type_dictionary(states: DataFrame) -> DataFrame:
    """Index each state's distinct non-null words from 0 by first occurrence, returning ``state_id, type_id, token``."""
    return _build_type_counts(states).drop("_uses")


def enumerate_types(states: DataFrame) -> DataFrame:
    """Add the ``type_id`` from :func:`type_dictionary` to every row. It is null where ``token`` is null."""
    indexed_df = lookup_join(
        states,
        _build_type_counts(states),
        ["state_id", "token"],
        "left",
        frequency="_uses",
    )
    return indexed_df.select(*states.columns, "type_id")


def pruned_type_weights(
    counts: DataFrame, type_vocab: DataFrame, min_weight: float = MIN_WEIGHT
) -> DataFrame:
    """Convert counts by topic and ``token`` to pruned weights keyed on the ``type_id`` of :func:`type_dictionary`."""
    # Prune before the join so that only the few remaining weights need a type_id lookup.
    pruned_df = normalize_and_prune(counts, "topic_id", "token", min_weight)
    return pruned_df.join(type_vocab, ["state_id", "token"]).select(
        "state_id", "topic_id", "type_id", "weight"
    )


def _build_type_counts(states: DataFrame) -> DataFrame:
    token_counts = _aggregate_occurrences(states.filter(all_not_null("token")), "token")
    indexed_df = with_ordinal(
        token_counts, ["row_id"], within=["state_id"], name="type_id"
    )
    return indexed_df.select("state_id", "type_id", "token", "_uses")


def _aggregate_occurrences(states: DataFrame, *keys: str) -> DataFrame:
    return states.groupBy("state_id", *keys).agg(
        F.min("row_id").alias("row_id"), F.count("*").alias("_uses")
    )

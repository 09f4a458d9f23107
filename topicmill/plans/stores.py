"""Jobs that write or update tables. Each job reads back and returns its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.predicates import is_finite, all_not_null
from topicmill.jobs import cleaning
from topicmill.jobs.bundle import write_bundle_from_table
from topicmill.jobs.exports import export_keyed, export_numbered, export_plain
from topicmill.jobs.incremental import IncrementalBundle
from topicmill.jobs.publishing import PublishedDictionary, PublishedWeights
from topicmill.jobs.running import stack_tables
from topicmill.jobs.state_export import export_states
from topicmill.jobs.withdrawal import RevisableStore
from topicmill.operators.bounds import MAX_STATES, collect_bounded
from topicmill.operators.ranking import top_tokens, topic_overview
from topicmill.operators.selection import filter_post_burn_in
from topicmill.operators.weights import DOCUMENT_TOPIC, TOPIC_TOKEN
from topicmill.plans import vocabulary, weights
from topicmill.sources.tables import read_tables
from topicmill.storage.scratch import new_scratch_path


def settled_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six-table bundle for the loaded post-burn-in states and return it as one long-format table."""
    states, state_metadata = read_tables(
        spark, data_dir, "state_tokens", "sampler_states"
    )
    bundle = write_bundle_from_table(
        states,
        filter_post_burn_in(state_metadata),
        new_scratch_path(spark, "bundle"),
        with_counts=True,
    )
    return stack_tables(bundle.tables)


def export_numbered_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the document-topic mean counts as a compressed table with row numbers."""
    counts = weights.document_topic_mean_counts(spark, data_dir)
    return export_numbered(
        counts, DOCUMENT_TOPIC, new_scratch_path(spark, "mean-counts")
    )


def export_numbered_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the averaged topic-word weights as a compressed table with row numbers."""
    return export_numbered(
        weights.topic_token_averaged(spark, data_dir),
        TOPIC_TOKEN,
        new_scratch_path(spark, "weights"),
    )


def export_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dictionary as a compressed table with the key column first. Empty words are read back as null."""
    return export_keyed(
        vocabulary.dictionary(spark, data_dir),
        ["token_id"],
        new_scratch_path(spark, "dictionary"),
    )


def export_pooled_mixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the pooled document-topic weights as an uncompressed table."""
    return export_plain(
        weights.document_topic_pooled(spark, data_dir),
        DOCUMENT_TOPIC,
        new_scratch_path(spark, "pooled"),
    )


def saved_topic_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the top words per topic for each saved model, labelled from the published dictionary."""
    saved_weights, published_dictionary = read_tables(
        spark, data_dir, "saved_topic_weights", "saved_dictionary"
    )
    topic_keys = ["model_id", "topic_id"]
    top_words = top_tokens(
        saved_weights.filter(all_not_null(*TOPIC_TOKEN) & is_finite("weight")),
        group=topic_keys,
        decimals=None,
    )
    stored = export_keyed(
        topic_overview(top_words, published_dictionary, topic_keys),
        topic_keys,
        new_scratch_path(spark, "overview"),
    )
    return stored.fillna({"tokens": ""})


def bundle_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the listed states to an empty store one at a time."""
    states, state_metadata = read_tables(
        spark, data_dir, "state_tokens", "sampler_states"
    )
    store = IncrementalBundle(spark, new_scratch_path(spark, "incremental"))
    for (state_id,) in sorted(
        collect_bounded(state_metadata.select("state_id"), MAX_STATES, "states")
    ):
        store.add(state_id, states.filter(F.col("state_id") == state_id))
    return store.read()


def dictionary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new token ids from the states into a copy of the published dictionary."""
    states, published_dictionary = read_tables(
        spark, data_dir, "state_tokens", "saved_dictionary"
    )
    store = PublishedDictionary(spark, new_scratch_path(spark, "published-dictionary"))
    store.start_from(published_dictionary)
    store.merge(states)
    return store.read()


def saved_weights_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the averaged document-topic weights into a table of each document's latest export."""
    states, exports = read_tables(
        spark, data_dir, "state_tokens", "saved_document_weights"
    )
    store = PublishedWeights(spark, new_scratch_path(spark, "published-weights"))
    store.start_from(exports)
    store.refresh(states)
    return store.read()


def clean_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the states into clean and quarantine tables and return a summary of both."""
    states, state_metadata = read_tables(
        spark, data_dir, "state_tokens", "sampler_states"
    )
    return cleaning.clean_states(
        states, state_metadata, new_scratch_path(spark, "cleaned")
    ).summary()


def export_state_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the listed states as text files in the sampler's format and return their lines."""
    states, state_metadata = read_tables(
        spark, data_dir, "state_tokens", "sampler_states"
    )
    return export_states(
        states, state_metadata, new_scratch_path(spark, "state-files")
    ).lines(spark)


def withdraw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete documents that are not in the index from a stored copy of the listed states and return a topic report."""
    states, state_metadata, document_index = read_tables(
        spark, data_dir, "state_tokens", "sampler_states", "document_index"
    )
    store = RevisableStore(spark, new_scratch_path(spark, "revisable"))
    store.start_from(states, state_metadata)
    store.withdraw(document_index)
    return store.report()

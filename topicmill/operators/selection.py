"""Filter states using the metadata in the sampler states table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.operators.skew import lookup_join


def filter_listed_states(
    states: DataFrame, sampler_states: DataFrame, *metadata_cols: str
) -> DataFrame:
    """Keep rows whose ``state_id`` is in ``sampler_states``, adding ``metadata_cols`` from that table."""
    return lookup_join(
        states, sampler_states.select("state_id", *metadata_cols), ["state_id"]
    )


def filter_post_burn_in(sampler_states: DataFrame) -> DataFrame:
    """Keep the sampler states that were saved after burn-in."""
    return sampler_states.filter(~F.col("burn_in"))


def filter_valid_topic_rows(
    states: DataFrame, sampler_states: DataFrame, *metadata_cols: str
) -> DataFrame:
    """Keep rows of listed states where ``0 <= topic_id < n_topics``, adding ``n_topics`` and ``metadata_cols``."""
    listed_df = filter_listed_states(states, sampler_states, "n_topics", *metadata_cols)
    return listed_df.filter(
        (F.col("topic_id") >= 0) & (F.col("topic_id") < F.col("n_topics"))
    )

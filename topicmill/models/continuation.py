"""Resume training from each chain's latest state to produce more states to average over."""

import itertools
import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.predicates import all_not_null
from topicmill.models.sampler import Chain, Sampler
from topicmill.models.training import SWEEPS_PER_EXCHANGE
from topicmill.operators.bounds import (
    MAX_STATES,
    collect_bounded,
    create_local_dataframe,
)
from topicmill.operators.numbering import with_ordinal
from topicmill.operators.positions import POSITION, by_position, state_positions
from topicmill.operators.selection import filter_listed_states
from topicmill.operators.skew import lookup_join, task_count
from topicmill.operators.vocabulary import get_first_token_occurrences
from topicmill.storage import files
from topicmill.storage.scratch import materialize
from topicmill.storage.versioned import VersionedTable

_TOKEN_SCHEMA = "row_id long, state_id long, document_id long, pos long, token_id long, token string, topic_id long"
_SAMPLER_STATE_SCHEMA = "state_id long, chain_name string, iteration int, burn_in boolean, n_topics int, alpha double, beta double"


class ResumableChainTrainer:
    """Samples additional states for each chain and checkpoints them under ``folder``.

    Each step atomically commits one new state per chain. After an interruption, training resumes from the last
    committed step and produces the same states as an uninterrupted run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tokens = VersionedTable(
            spark, files.join(folder, "state_tokens"), _TOKEN_SCHEMA
        )
        self.listing = VersionedTable(
            spark, files.join(folder, "sampler_states"), _SAMPLER_STATE_SCHEMA
        )

    def sampler_states(self) -> DataFrame:
        """Return metadata for the new states, which take the lowest non-negative ids not used by the input states."""
        return self.listing.read()

    def states(self) -> DataFrame:
        """Return the token rows of the new states. ``row_id`` is unique across these rows and follows text order."""
        return self.tokens.read(before=self.listing.next_version())

    def train(
        self,
        states: DataFrame,
        sampler_states: DataFrame,
        n_states: int = 2,
        exchanges: int = 1,
    ) -> None:
        """Continue each chain from its latest non-empty state until ``n_states`` new states per chain are stored."""
        vocabulary = materialize(
            get_first_token_occurrences(states).select("token_id", "token")
        )
        id_sources = (states, sampler_states, self.sampler_states())
        state_ids = reduce(
            DataFrame.union, (df.select("state_id") for df in id_sources)
        )
        used_ids = {
            row.state_id
            for row in collect_bounded(state_ids.distinct(), MAX_STATES, "states")
        }
        free_ids = (
            state_id for state_id in itertools.count() if state_id not in used_ids
        )
        for step in range(self.listing.next_version(), n_states):
            if step > 0:
                states = self.states()
                sampler_states = self.sampler_states()
            tokens, metadata = self._advance(
                states, sampler_states, free_ids, exchanges, distinct=step > 0
            )
            ordered = with_ordinal(
                tokens, ["state_id", *POSITION], n_tasks=task_count(tokens)
            )
            numbered = ordered.withColumn(
                "row_id", F.col("ordinal") + self.states().count()
            )
            self.tokens.write(
                lookup_join(numbered, vocabulary, ["token_id"], "left"), step
            )
            self.listing.write(metadata, step)

    def _advance(
        self,
        states: DataFrame,
        sampler_states: DataFrame,
        free_ids: Iterator[int],
        exchanges: int,
        distinct: bool,
    ) -> tuple[DataFrame, DataFrame]:
        """Sample each chain's next state and return the tokens and metadata. Tokens without a valid topic get one.

        Set ``distinct`` to skip deduplication when ``states`` has one row per state and position, as checkpoints do.
        """
        valid_tokens = states.filter(all_not_null(*POSITION, "token_id"))
        non_empty_states = sampler_states.join(
            valid_tokens.select("state_id").distinct(), "state_id", "left_semi"
        )
        latest = F.max_by(
            F.struct(*self.listing.schema.names), F.struct("iteration", "state_id")
        ).alias("last")
        latest_states = collect_bounded(
            non_empty_states.groupBy("chain_name").agg(latest).select("last.*"),
            MAX_STATES,
            "chains",
        )

        chains, mapping_rows, metadata_rows = {}, [], []
        for state, new_id in zip(
            sorted(latest_states, key=lambda state: state.chain_name), free_ids
        ):
            priors = {
                name: state[name]
                for name in ("alpha", "beta")
                if state[name] and 0 < state[name] < math.inf
            }
            chain = chains[new_id] = Chain(state.n_topics, seed=new_id, **priors)
            mapping_rows.append((state.state_id, new_id, state.n_topics))
            iteration = state.iteration + exchanges * SWEEPS_PER_EXCHANGE
            metadata_rows.append(
                (
                    new_id,
                    state.chain_name,
                    iteration,
                    state.burn_in,
                    state.n_topics,
                    chain.alpha,
                    chain.beta,
                )
            )

        id_mapping = create_local_dataframe(
            self.spark, mapping_rows, "state_id long, new_id long, n_topics int"
        )
        topic_id = F.when(
            (F.col("topic_id") >= 0) & (F.col("topic_id") < F.col("n_topics")),
            F.col("topic_id"),
        )
        initial_tokens = filter_listed_states(
            valid_tokens, id_mapping, "new_id", "n_topics"
        )
        initial_tokens = initial_tokens.withColumns(
            {"state_id": F.col("new_id"), "topic_id": topic_id}
        )
        sampler = Sampler(
            (
                initial_tokens
                if distinct
                else state_positions(
                    by_position(initial_tokens), "token_id", "topic_id"
                )
            ),
            chains,
        )
        sampler.run(exchanges, SWEEPS_PER_EXCHANGE)
        return sampler.tokens, create_local_dataframe(
            self.spark, metadata_rows, self.listing.schema
        )

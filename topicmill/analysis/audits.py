"""Data quality checks for state files, loaded states and previous exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.functions.fields import Dialect, as_number
from topicmill.functions.numeric import (
    bitmap_bucket,
    count_distinct_in_bucket,
    snap_to_zero,
)
from topicmill.functions.predicates import is_finite, is_positive, all_not_null
from topicmill.operators.positions import POSITION
from topicmill.operators.weights import DOCUMENT_TOPIC, document_mixes, with_total
from topicmill.sources.state_lines import (
    ACCEPTED,
    BLANK,
    COMMENT,
    SAMPLER_COLUMN_NAMES,
    ID_FIELDS,
    REJECTED,
    parse_lines,
)

LINE_CLASSES = (BLANK, COMMENT, REJECTED, "partial", "complete")

# Prefixes of the comment lines in which samplers record their priors.
ALPHA_LINE, BETA_LINE = "#alpha :", "#beta :"


def audit_lines(lines: DataFrame, state_ids: DataFrame) -> DataFrame:
    """Count lines by state, dialect and parse status in a single pass. A partial line is missing an id field.

    ``state_ids`` lists the states to report, so states without lines appear with zero counts.
    """
    completeness = F.when(all_not_null(*ID_FIELDS), "complete").otherwise("partial")
    line_class = F.when(F.col("status") == ACCEPTED, completeness).otherwise(
        F.col("status")
    )
    dialect_cols = [dialect.value for dialect in Dialect]
    for dialect in Dialect:
        lines = (
            parse_lines(lines, dialect)
            .withColumn(dialect.value, line_class)
            .drop("status", *SAMPLER_COLUMN_NAMES)
        )

    counts = state_ids.select("state_id").join(
        lines.groupBy("state_id", *dialect_cols).count(), "state_id", "left"
    )
    by_dialect = counts.unpivot(
        ["state_id", "count"], dialect_cols, "dialect", "class"
    ).groupBy("state_id", "dialect")
    class_counts = {
        name: F.when(F.col("class") == name, F.col("count")).otherwise(0)
        for name in LINE_CLASSES
    }
    return by_dialect.agg(
        *(F.sum(count).alias(f"n_{name}") for name, count in class_counts.items())
    )


def state_priors(lines: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Parse ``beta`` and per-topic ``alpha`` from each state's first matching comment lines, ordered by ``order_col``.

    Non-numeric values become null and keep their position. States without an alpha line produce no rows.
    """
    text = F.col("line_text")

    def extract_values(prefix: str) -> Column:
        first_line = F.min_by(text, F.when(text.startswith(prefix), F.col(order_col)))
        return F.regexp_extract_all(
            F.substr(first_line, F.lit(len(prefix) + 1)), F.lit("[^ \t]+"), 0
        )

    prior_lines = lines.filter(text.startswith(ALPHA_LINE) | text.startswith(BETA_LINE))
    priors = prior_lines.groupBy("state_id").agg(
        extract_values(ALPHA_LINE).alias("alphas"),
        as_number(F.get(extract_values(BETA_LINE), 0)).alias("beta"),
    )
    topic_priors = priors.select(
        "state_id", F.posexplode("alphas").alias("place", "value"), "beta"
    )
    topic_id = F.col("place").cast("long").alias("topic_id")
    return topic_priors.select(
        "state_id", topic_id, as_number(F.col("value")).alias("alpha"), "beta"
    )


def corpus_mismatches(states: DataFrame) -> DataFrame:
    """Find documents that are unsafe to combine across states: missing, incomplete or with conflicting tokens."""
    valid_rows = states.filter(all_not_null(*POSITION))
    bucket_stats = valid_rows.groupBy(*POSITION, bitmap_bucket("state_id")).agg(
        count_distinct_in_bucket("state_id").alias("states"),
        F.min("token_id").alias("low"),
        F.max("token_id").alias("high"),
    )
    position_stats = bucket_stats.groupBy(*POSITION).agg(
        F.sum("states").alias("covered_by"),
        (F.min("low") != F.max("high")).alias("conflict"),
    )
    coverage = position_stats.groupBy("document_id", "covered_by").agg(
        F.count("*").alias("positions"), F.count_if("conflict").alias("conflicts")
    )
    state_counts = valid_rows.groupBy("document_id").agg(
        F.count_distinct("state_id").alias("n_states")
    )
    gap_count = F.when(
        F.col("covered_by") < F.col("n_states"), F.col("positions")
    ).otherwise(0)
    document_stats = (
        coverage.join(state_counts, "document_id")
        .withColumn(
            "n_absent",
            states.agg(F.count_distinct("state_id")).scalar() - F.col("n_states"),
        )
        .groupBy("document_id", "n_states", "n_absent")
        .agg(
            F.sum("positions").alias("n_positions"),
            F.sum(gap_count).alias("n_gaps"),
            F.sum("conflicts").alias("n_conflicts"),
        )
    )
    return document_stats.filter(F.greatest("n_absent", "n_gaps", "n_conflicts") > 0)


def audit_exports(exports: DataFrame, document_index: DataFrame) -> DataFrame:
    """Count each export's invalid rows, duplicate keys and unknown documents, and summarize document weight totals."""
    is_valid = (
        all_not_null(*DOCUMENT_TOPIC) & is_finite("weight") & (F.col("weight") >= 0)
    )
    # Null out invalid rows, so they form one group per export that is excluded from document and pair counts.
    masked = exports.select(
        "bundle_id",
        *(
            F.when(is_valid, F.col(name)).alias(name)
            for name in (*DOCUMENT_TOPIC, "weight")
        ),
    )
    document_stats = masked.groupBy("bundle_id", "document_id").agg(
        F.count("*").alias("rows"),
        F.count_distinct("topic_id").alias("pairs"),
        F.sum("weight").alias("total"),
    )
    joined = document_stats.join(
        document_index.select("document_id", F.lit(True).alias("known")),
        "document_id",
        "left",
    )
    has_document_id = all_not_null("document_id")
    return joined.groupBy("bundle_id").agg(
        F.sum("rows").alias("n_rows"),
        F.sum(F.when(has_document_id, 0).otherwise(F.col("rows"))).alias("n_bad"),
        F.sum(
            F.when(has_document_id, F.col("rows") - F.col("pairs")).otherwise(0)
        ).alias("n_repeated"),
        F.count("document_id").alias("n_documents"),
        F.count_if(has_document_id & F.col("known").isNull()).alias("n_unknown"),
        F.min("total").alias("min_total"),
        F.avg("total").alias("mean_total"),
        F.max("total").alias("max_total"),
    )


def export_drift(exports: DataFrame, states: DataFrame) -> DataFrame:
    """Compare exported and current topic distributions per document: total variation distance, topics gained and lost."""
    valid_exports = exports.filter(
        all_not_null(*DOCUMENT_TOPIC) & is_positive("weight")
    )
    summed_weights = (
        valid_exports.groupBy("bundle_id", *DOCUMENT_TOPIC)
        .agg(F.sum("weight").alias("saved"))
        .repartition("document_id")
    )
    saved_weights = with_total(
        summed_weights, ["document_id", "bundle_id"], "topic_id", "saved"
    )
    weight_map = F.map_from_entries(
        F.collect_list(F.struct("topic_id", "weight"))
    ).alias("mix")
    current_distributions = (
        document_mixes(states).groupBy("document_id").agg(weight_map)
    )

    # Both distributions sum to 1, so half their L1 distance equals the sum of the saved topics' weight decreases.
    current_weight = F.try_element_at("mix", F.col("topic_id"))
    weight_decrease = F.greatest(
        F.col("saved") / F.col("total") - F.coalesce(current_weight, F.lit(0.0)),
        F.lit(0.0),
    )
    by_document = saved_weights.join(current_distributions, "document_id").groupBy(
        "bundle_id", "document_id"
    )
    return by_document.agg(
        snap_to_zero(F.least(F.sum(weight_decrease), F.lit(1.0))).alias("distance"),
        (F.max(F.size("mix")) - F.count(current_weight)).alias("n_gained"),
        F.count_if(current_weight.isNull()).alias("n_lost"),
    )

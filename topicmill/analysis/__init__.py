"""Reports on sampler states. Each report takes DataFrames and returns a DataFrame.

Documents and words are high-cardinality keys that may be heavily skewed; topics and states are low-cardinality. Rows
are therefore pre-aggregated into counts, and windows and collected lists are limited to one row per topic, state or
period. Groups that could span a vocabulary, a corpus or a document's text use :mod:`topicmill.operators.skew`,
:mod:`topicmill.operators.ranking` or :mod:`topicmill.operators.positions` instead.
"""

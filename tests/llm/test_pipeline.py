"""Test that each stage handles defects injected into synthetic documents and leaves clean documents unchanged."""

import corpus_pipeline
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from topicmill.operators.bounds import create_local_dataframe
from topicmill.storage.scratch import stage

QUESTION = generate_text(-1000, 14)
PASSAGE = generate_text(-2000, 70)


def write_corpus_folder(spark, path, rows):
    create_documents_df(spark, rows).write.parquet(str(path / "documents.parquet"))
    create_local_dataframe(
        spark, [(1, QUESTION)], "item_id long, text string"
    ).write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_every_stage_takes_effect(spark, tmp_path):
    clean_rows = [(i, generate_text(i, 150)) for i in range(60)] + [
        (None, generate_text(60, 150), None, None),
        (61, generate_text(61, 40_000)),
    ]
    rows = [
        *clean_rows,
        clean_rows[0],
        (100, None),
        (101, generate_text(101, 150).replace(" ", "### ")),
        (102, clean_rows[1][1] + "\n"),
    ]
    rows += [
        (103, f"{generate_text(103, 80)}:{PASSAGE}"),
        (104, f"{PASSAGE};{generate_text(104, 80)}"),
    ]
    rows += [(105, f"{generate_text(105, 80)} {QUESTION}")]
    data_dir = write_corpus_folder(spark, tmp_path, rows)

    docs = with_conflicting_columns(create_documents_df(spark, rows))
    for (_, transform), dropped_ids in zip(
        corpus_pipeline.STAGES, [{100, 101}, {102}, set(), {105}]
    ):
        input_df, docs = docs, stage(transform(spark, docs, data_dir))
        texts = {
            row.doc_id: row.text
            for row in docs.collect()
            if row.n_chars == len(row.text) and row.spans == "mine"
        }
        assert (
            docs.dtypes == input_df.dtypes
            and {row.doc_id for row in input_df.collect()} - texts.keys() == dropped_ids
        )
    assert docs.count() == len(texts)
    assert texts == dict(row[:2] for row in clean_rows) | {
        103: f"{generate_text(103, 80)}:",
        104: f";{generate_text(104, 80)}",
    }

    mixed_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert all(texts[row.doc_id] == row.text for row in mixed_rows)
    assert sorted(row.epoch for row in mixed_rows if row.doc_id is None) == [0, 1]


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus_folder(spark, tmp_path, [])
    ).isEmpty()


def test_removes_duplicate_passage_below_byte_threshold(spark):
    passage = " ".join(f"w{number}" for number in range(55))
    rows = [
        (i, f"{generate_text(i, 60)} before{i} {passage} after{i}") for i in range(3)
    ] + [(3, generate_text(3, 60)), (4, None)]
    result = corpus_pipeline.deduplicate_passages(
        spark, create_documents_df(spark, rows), ""
    ).collect()
    assert len(passage.encode()) < 400 and all(
        row.n_chars == len(row.text) for row in result if row.text
    )
    expected = dict(rows) | {
        i: f"{generate_text(i, 60)} before{i} after{i}" for i in (1, 2)
    }
    assert {row.doc_id: row.text for row in result} == expected

"""Test importing the ZIP archives of earlier bundles. The invalid rows and corrupt archives are synthetic."""

import zipfile

import pytest
from pyspark.errors import PythonException

from tests.comparing import assert_rows
from topicmill.jobs.archives import import_bundles, read_imported_bundles

WEIGHTS_HEADER = "\tdocument_id\ttopic_id\tweight\n"


def write_bundle_folder(folder, **tables):
    folder.mkdir()
    for name, text in tables.items():
        with zipfile.ZipFile(
            folder / f"{name}.zip", "w", zipfile.ZIP_DEFLATED
        ) as archive:
            archive.writestr(f"{name}.csv", text)
    return str(folder)


def test_rows_are_cast_or_quarantined_and_reimport_overwrites_them(spark, tmp_path):
    rows = [
        "7\t1.0\t1e-05",
        "7\t1\t0",
        "\t1\t0.5",
        "7\t1\t",
        "7\t1\tinf",
        "7\t1\t-1",
        "7\t1.5\t1",
    ]
    weights_tsv = WEIGHTS_HEADER + "".join(
        f"{row_number}\t{row}\r\n" for row_number, row in enumerate(rows)
    )
    dictionary_tsv = 'token_id\ttoken\tdfs\n0\tNA\t0\n1\t\t0\n2\t" a""\t\nb "\t0\n3\t0042\t0\nx\ty\t0\n'
    first_bundle = write_bundle_folder(
        tmp_path / "a å", document_topic_weights=weights_tsv, dictionary=dictionary_tsv
    )
    second_bundle = write_bundle_folder(
        tmp_path / "b", document_topic_weights=WEIGHTS_HEADER + "0\t8\t2\t1\n"
    )

    imported = import_bundles(spark, [first_bundle, second_bundle], tmp_path / "store")
    assert_rows(
        imported.tables["document_topic_weights"],
        [(7, 1, 1e-5, 0), (7, 1, 0, 0), (8, 2, 1, 1)],
    )
    assert_rows(
        imported.tables["dictionary"].select("token"),
        [("NA",), (None,), (' a"\t\nb ',), ("0042",)],
    )
    assert_rows(imported.tables["topic_type_weights"], [])
    invalid_rows = [
        (f"{first_bundle}/document_topic_weights.zip", row_number)
        for row_number in range(2, 7)
    ]
    assert_rows(
        imported.quarantine.select("archive", "row_number"),
        [*invalid_rows, (f"{first_bundle}/dictionary.zip", 4)],
    )

    reimported = import_bundles(spark, {0: second_bundle}, tmp_path / "store")
    assert_rows(
        reimported.tables["document_topic_weights"], [(8, 2, 1, 0), (8, 2, 1, 1)]
    )
    assert reimported.tables["dictionary"].isEmpty() and reimported.quarantine.isEmpty()


def test_unreadable_archive_raises_and_leaves_store_unchanged(spark, tmp_path):
    valid_bundle = write_bundle_folder(
        tmp_path / "good", document_topic_weights=WEIGHTS_HEADER + "0\t8\t2\t1\n"
    )
    import_bundles(spark, [valid_bundle], tmp_path / "store")

    invalid_header_bundle = write_bundle_folder(
        tmp_path / "misnamed", dictionary="id\ttoken\tdfs\n1\ta\t0\n"
    )
    truncated_bundle = write_bundle_folder(tmp_path / "cut")
    (tmp_path / "cut" / "dictionary.zip").write_bytes(
        (tmp_path / "misnamed" / "dictionary.zip").read_bytes()[:40]
    )
    for folder in (invalid_header_bundle, truncated_bundle):
        with pytest.raises(
            PythonException, match=f"can't read {folder}/dictionary.zip"
        ):
            import_bundles(spark, [folder], tmp_path / "store")
    assert (
        read_imported_bundles(spark, tmp_path / "store")
        .tables["document_topic_weights"]
        .count()
        == 1
    )

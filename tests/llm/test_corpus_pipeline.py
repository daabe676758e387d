"""Test the corpus pipeline on sample documents with injected duplicates and low-quality text."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import add_conflicting_columns
from tests.support import make_df


def test_each_stage_removes_only_its_target_documents(spark, data_root, tmp_path):
    sample = pq.read_table(data_root / "sf0.001" / "documents.parquet")
    labels = pq.read_table(data_root / "sf0.001" / "labels.parquet")
    high_quality_ids = {
        row["doc_id"] for row in labels.to_pylist() if row["quality"] == 1
    }
    rows = sample.to_pylist()
    clean_rows = [
        row
        for row in rows
        if row["doc_id"] in high_quality_ids and row["n_chars"] > 2000
    ]
    base_text, other_text = (
        " ".join(row["text"].split()[::-1]) for row in clean_rows[:2]
    )
    injected_docs = {
        1000: base_text,
        1001: base_text.replace(" ", "  ", 3),
        1002: f"Indeed {base_text}",
        1003: "BUY!! NOW!! " * 80,
        1004: None,
        None: other_text,
    }
    rows += [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*injected_docs.items(), (1000, base_text)]
    ]
    documents = pa.Table.from_pylist(rows, sample.schema)
    documents = documents.append_column("kept", pa.repeat("extra", len(rows)))
    pq.write_table(documents, tmp_path / "documents.parquet")
    pq.write_table(labels, tmp_path / "labels.parquet")

    chunks = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).toArrow()

    stage_outputs = {
        name: pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert all(
        table.column_names == documents.column_names for table in stage_outputs.values()
    )
    ids_by_stage = {
        name: table["doc_id"].fill_null(9999).to_pylist()
        for name, table in stage_outputs.items()
    }
    assert high_quality_ids <= set(ids_by_stage["quality"])
    assert {
        name: sorted(doc_id for doc_id in ids if doc_id >= 1000)
        for name, ids in ids_by_stage.items()
    } == {
        "quality": [1000, 1000, 1001, 1002, 9999],
        "exact_dedup": [1000, 1002, 9999],
        "near_dedup": [1000, 9999],
    }
    expected_tokens = sum(
        len(text.split()) + 1
        for text in stage_outputs["near_dedup"]["text"].to_pylist()
    )
    assert sum(chunks["n_tokens"].to_pylist()) == expected_tokens


def test_every_stage_handles_empty_input(spark, sample_dir):
    empty_df = add_conflicting_columns(
        make_df(spark, "doc_id long, text string, lang string, source string")
    )
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, empty_df, sample_dir)
        assert result_df.isEmpty() and (
            result_df.columns == empty_df.columns or name == "packing"
        )

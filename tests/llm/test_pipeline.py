"""Test that each pipeline stage applies its filters or edits and leaves clean documents unchanged."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql.functions import length

import corpus_pipeline
from sondera.runtime import materialize_table, get_checkpoint_dir
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_conflicting_columns,
    make_corpus,
    prose,
)
from tests.support import to_sorted_tuples

# Synthetic email address for testing.
EMAIL_ADDRESS = "ana.perez@mail.example.com"
SHARED_LINE = prose(8, 1)
TEXTS = [
    f"{prose(9, 2)}\n{SHARED_LINE}",
    f"{SHARED_LINE}\n{prose(9, 3)}",
    f"{prose(9, 2)}\n{SHARED_LINE}",
    prose(30, 4),
    prose(30, 4) + " And one more.",
    f"{prose(5, 5)} Write to {EMAIL_ADDRESS} today.",
    " ".join(word + "$$$" for word in prose(9, 6).split()),
    None,
    prose(3000, 7),
]


def documents(spark, texts, ids=None, extra=()):
    docs = make_corpus(
        spark, texts, ids, **make_conflicting_columns(texts, "lang", "source", *extra)
    )
    return docs.withColumn("n_chars", length("text").cast("bigint"))


def test_each_stage_preserves_schema_and_produces_expected_rows(spark):
    docs = documents(
        spark, TEXTS, extra=["findings", "removed_lines", "kept", "odd.name"]
    )
    input_dtypes, stage_outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_table(stage(spark, docs, ""))
        stage_outputs[name] = collect_by_id(docs)
        assert docs.dtypes == input_dtypes
        for doc in stage_outputs[name].values():
            assert doc["n_chars"] == len(doc["text"]) and doc["findings"] == "findings"
    assert set(stage_outputs["quality_rules"]) == {0, 1, 2, 3, 4, 5, 8}
    assert set(stage_outputs["line_dedup"]) == {0, 1, 3, 4, 5, 8}
    assert (
        set(stage_outputs["near_dedup"]) == set(stage_outputs["pii"]) == {0, 1, 3, 5, 8}
    )
    texts = {doc_id: doc["text"] for doc_id, doc in stage_outputs["pii"].items()}
    assert [texts[0], texts[1], texts[3], texts[8]] == [
        TEXTS[0],
        prose(9, 3),
        TEXTS[3],
        TEXTS[8],
    ]
    assert EMAIL_ADDRESS not in texts[5] and len(texts[5]) == len(TEXTS[5])


def test_downstream_stages_preserve_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_TEXTS, [None, *range(1, len(EDGE_CASE_TEXTS))])
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert to_sorted_tuples(stage(spark, docs, "")) == to_sorted_tuples(docs)


def test_run_packs_retained_documents_and_removes_intermediate_checkpoints(
    spark, tmp_path
):
    documents(spark, TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    existing_paths = set(checkpoint_dir.iterdir())
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert spark.read.parquet(str(tmp_path / "documents.parquet")).count() == len(TEXTS)
    assert to_sorted_tuples(packed.filter("piece = 0").select("doc_id")) == [
        (0,),
        (1,),
        (3,),
        (5,),
        (8,),
    ]


def test_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

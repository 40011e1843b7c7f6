"""Integration tests for the five-stage corpus pipeline."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    collect_sorted_ids,
    generate_text,
)
from townledger.storage.scratch import materialize


def test_each_stage_processes_previous_stage_output(spark, frame):
    article = generate_text(1, 3000)
    passage = generate_text(2, 60)
    unique_text = generate_text(3, 40)
    texts = [
        article,
        "404",
        article.replace(" ", "  "),
        f"{article} nu",
        f"{generate_text(4, 200)}\n{passage}",
        f"{passage}\t{unique_text}",
        passage[:90],
    ]
    docs = frame(
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "aa", "s", len(text)) for doc_id, text in enumerate(texts)],
    )
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    ids_per_stage = []
    for _, stage in cleaning_stages:
        output_df = materialize(stage(spark, docs, ""))
        assert output_df.dtypes == docs.dtypes
        ids_per_stage.append(collect_sorted_ids(docs := output_df))
    assert ids_per_stage == [
        [0, 2, 3, 4, 5, 6],
        [0, 3, 4, 5, 6],
        [0, 4, 5, 6],
        [0, 4, 5],
    ]
    rows = collect_by_id(docs)
    assert [rows[doc_id].text for doc_id in (0, 4, 5)] == [
        article,
        texts[4],
        f"\t{unique_text}",
    ]
    assert rows[5].n_chars == len(unique_text) + 1
    assert set(collect_sorted_ids(packing_stage(spark, docs, ""))) == {0, 4, 5}


@pytest.mark.parametrize("stage", ["exact_dedup", "simhash_near_dedup"])
def test_rows_with_same_id_are_deduplicated_individually(spark, frame, stage):
    text_a, text_b, text_c = (generate_text(seed, 80) for seed in range(3))
    rows = [
        (1, text_a, "a"),
        (2, text_a, "a"),
        (2, text_b, "b"),
        (2, text_b, "a"),
        (2, text_b.replace(" ", "\t"), "a"),
        (3, None, "a"),
        (3, "", "a"),
        (4, text_b, "a"),
        (4, text_a, "a"),
        (5, text_c, None),
    ]
    docs = frame("doc_id bigint, text string, key string", rows).withColumns(
        {
            "row": F.create_map(F.lit("k"), F.lit(1)),
            "kept": F.lit(False),
            "a.b": F.lit(None),
        }
    )
    deduped_df = dict(corpus_pipeline.STAGES)[stage](spark, docs.repartition(3), "")
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(row[:3] for row in deduped_df.collect()) == [
        rows[i] for i in (0, 3, 5, 9)
    ]


def test_handles_edge_cases(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_ids(
        corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0")
    ) == [-8, 4, 7]


def test_handles_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

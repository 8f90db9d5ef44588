"""Tests that each pipeline stage removes exactly the records it targets. All text is synthetic."""

import random

import pyarrow as pa

from corpus_pipeline import STAGES, run
from tallyhouse.llm.corpus import read_documents
from tallyhouse.sources.scratch import materialize
from tests.llm.corpora import collect_by_id, generate_text, write_table


def test_each_stage_removes_only_expected_records(spark, tmp_path):
    rng = random.Random(14)
    benchmark_text = generate_text(rng, 20)
    footer = generate_text(rng, 8)
    texts = {
        doc_id: generate_text(rng, 40) + " glorp" * (doc_id % 4 == 0)
        for doc_id in range(300)
    }
    texts |= {
        301: f"{generate_text(rng, 40)}\n{footer}",
        302: f"{(unique_line := generate_text(rng, 40))}\n{footer}",
        303: texts[1],
        305: texts[2].replace(" ", "\n", 20),
        306: f"{generate_text(rng, 30)} {benchmark_text[:69]}",
        307: None,
        309: "",
        310: generate_text(rng, 30_000),
    }
    nulls = pa.nulls(len(texts), pa.string())
    columns = {
        "lang": nulls,
        "source": nulls,
        "n_chars": nulls.cast(pa.int64()),
        "score": nulls,
    }
    write_table(
        tmp_path,
        "labels",
        doc_id=range(300),
        toxic=[int(doc_id % 4 == 0) for doc_id in range(300)],
    )
    write_table(tmp_path, "benchmark", item_id=[1], text=[benchmark_text])
    input_dir = write_table(
        tmp_path, "documents", doc_id=list(texts), text=list(texts.values()), **columns
    )

    docs_df = read_documents(spark, input_dir)
    remaining_ids = set(texts)
    for (name, stage), removed_ids in zip(
        STAGES, [set(range(0, 300, 4)), {303}, {305}, {306}], strict=False
    ):
        docs_df = materialize(stage(spark, docs_df, input_dir), name)
        remaining_ids -= removed_ids
        assert collect_by_id(docs_df).keys() == remaining_ids and docs_df.columns == [
            "doc_id",
            "text",
            *columns,
        ]
    assert docs_df.filter("doc_id = 302").select("text", "n_chars").first() == (
        unique_line,
        len(unique_line),
    )
    assert (
        collect_by_id(
            STAGES[-1][1](spark, docs_df, input_dir).filter("piece = 0")
        ).keys()
        == remaining_ids
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    empty_ids = pa.array([], pa.int64())
    empty_texts = pa.array([], pa.string())
    write_table(tmp_path, "labels", doc_id=empty_ids, toxic=empty_ids)
    write_table(tmp_path, "benchmark", item_id=empty_ids, text=empty_texts)
    packed_df = run(
        spark, write_table(tmp_path, "documents", doc_id=empty_ids, text=empty_texts)
    )
    assert packed_df.isEmpty() and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        packed_df.columns
    )

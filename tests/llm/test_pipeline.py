"""Test that each corpus pipeline stage removes exactly the bad data injected for that stage."""

import hashlib
from functools import partial

import corpus_pipeline
from stratamart.llm.secret_scan import MASK
from stratamart.session import run_concurrently
from stratamart.sources.scratch import materialize, create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import rows

PASSAGE = generate_text(500, 12)


def write_benchmark(spark, corpus_dir) -> str:
    create_literal_df(spark, [(1, PASSAGE)], "item_id long, text string").write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


def test_injected_bad_data_is_removed_at_expected_stage(spark, tmp_path, encode):
    # The secret is synthetic test data.
    secret = hashlib.sha1(b"test").hexdigest()
    texts = {n: generate_text(n, 200) for n in range(60)}
    texts |= {
        100: None,
        101: generate_text(101, 200).replace(" ", "### "),
        102: texts[1],
        103: texts[2] + " with a tail",
    }
    texts |= {
        104: f"{generate_text(104, 200)} {PASSAGE}",
        105: f'{generate_text(105, 200)} token = "{secret}"',
    }
    corpus_dir, docs_df, dropped_ids = (
        write_benchmark(spark, tmp_path),
        make_documents_df(spark, texts.items()),
        {},
    )

    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(
            stage(spark, with_clashing_columns(docs_df), corpus_dir)
        )
        assert (
            output_df.dtypes == docs_df.select(*corpus_pipeline.DOCUMENT_COLUMNS).dtypes
        )
        dropped_ids[name], docs_df = [
            row[0]
            for row in rows(docs_df.join(output_df, "doc_id", "anti").select("doc_id"))
        ], output_df
    assert dropped_ids == {
        "quality_rules": [100, 101],
        "near_duplicates": [102, 103],
        "decontamination": [104],
        "secret_scan": [],
    }

    expected = {n: texts[n].replace(secret, MASK) for n in [*range(60), 105]}
    assert rows(docs_df.select("doc_id", "text", "n_chars")) == [
        (n, text, len(text)) for n, text in expected.items()
    ]
    token_counts_df = (
        corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir)
        .groupBy("doc_id")
        .sum("length")
    )
    assert rows(token_counts_df) == [
        (n, len(encode(text)) + 1) for n, text in expected.items()
    ]


def test_each_stage_handles_edge_case_documents(spark, tmp_path):
    records = [
        (1, None),
        (2, ""),
        (3, EDGE_CASE_TEXTS[-1]),
        (4, generate_text(4, 50)),
        (4, generate_text(4, 50)),
        (None, PASSAGE),
    ]
    corpus_dir = write_benchmark(spark, tmp_path)
    docs_df = make_documents_df(spark, [(*record, None, None) for record in records])
    names, stages = zip(*corpus_pipeline.STAGES, strict=True)
    results = run_concurrently(
        spark, *(partial(stage, spark, docs_df, corpus_dir) for stage in stages)
    )
    retained_ids = {
        name: [row[0] for row in rows(result)]
        for name, result in zip(names, results, strict=True)
    }
    assert set(retained_ids.pop("packing")) == {None, 1, 2, 3, 4}
    assert retained_ids == {
        "quality_rules": [None, 3, 4, 4],
        "near_duplicates": [1, 2, 3, 4],
        "decontamination": [1, 2, 3, 4, 4],
        "secret_scan": [None, 1, 2, 3, 4, 4],
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(corpus_pipeline.run(spark, write_benchmark(spark, tmp_path))) == []

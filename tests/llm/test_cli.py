"""Test that each CLI command passes its options to its operator and writes the result to the output directory."""

import pytest

from stratamart.llm.cli import main
from stratamart.llm.token_files import read_token_files
from stratamart.llm.warc_reader import read_archives
from stratamart.sources.scratch import create_literal_df
from tests.llm.support import make_documents_df, generate_text
from tests.support import rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    # All texts, hosts and turns are synthetic test data.
    pages = [(1, "http://a.org/", "<p>"), (2, "http://b.org/", "<p>")]
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "ho")]
    input_dfs = {
        "documents": make_documents_df(
            spark,
            [
                (1, generate_text(1, 40)),
                (2, f"{generate_text(1, 40)} {generate_text(2, 20)}"),
                (3, "a b c"),
            ],
        ),
        "benchmark": create_literal_df(
            spark, [(1, "a c")], "item_id long, text string"
        ),
        "pages": create_literal_df(
            spark, pages, "page_id long, url string, html string"
        ),
        "rules": create_literal_df(
            spark, [("block", "a.org", "/")], "verdict string, host string, path string"
        ),
        "turns": create_literal_df(
            spark, turns, "conv_id long, turn long, role string, text string"
        ),
    }
    tables_dir = tmp_path_factory.mktemp("tables")
    for name, df in input_dfs.items():
        df.write.parquet(str(tables_dir / name))
    return tables_dir


@pytest.mark.parametrize(
    ("command", "table", "options", "figure", "expected"),
    [
        ("quality", "documents", "", "count_if(kept)", 2),
        (
            "duplicates",
            "documents",
            "--min-percent 60",
            "count(DISTINCT component_id)",
            2,
        ),
        (
            "contamination",
            "documents",
            "--benchmark {}/benchmark --slop 1",
            "sum(n_hit)",
            3,
        ),
        ("redact", "documents", "", "count(text)", 3),
        ("urls", "pages", "--rules {}/rules", "max_by(host, verdict)", "a.org"),
        ("chat", "turns", "", "every(complete)", True),
        ("pack", "documents", "--end-id 0 --tokens 16", "max(length(ids))", 64),
        ("shard", "documents", "--shards 3", "count(DISTINCT shard)", 3),
        ("tokenize", "documents", "--end-id 2", "min(n_tokens)", 4),
        ("archive", "pages", "", "count(DISTINCT record_type)", 2),
    ],
)
def test_command_writes_expected_output(
    spark, tables, tmp_path, command, table, options, figure, expected
):
    output_path = str(tmp_path / "output")
    main(
        [
            command,
            str(tables / table),
            output_path,
            *(arg.format(tables) for arg in options.split()),
        ],
        spark,
    )
    reader = {"tokenize": read_token_files, "archive": read_archives}.get(command)
    output_df = (
        reader(spark, output_path) if reader else spark.read.parquet(output_path)
    )
    assert rows(output_df.selectExpr(figure)) == [(expected,)]


def test_rejects_existing_output_path(spark, tables):
    with pytest.raises(SystemExit):
        main(["quality", str(tables / "documents"), str(tables / "pages")], spark)

"""Tests that token files store exactly the tokenizer's IDs, in document order."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from stratamart.llm import varbyte
from stratamart.llm.queries import token_file_contents
from stratamart.llm.token_files import RANK_FILE, read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    compute_crc32,
    make_documents_df,
    generate_text,
)
from tests.support import rows


def compute_expected_layout(records, encode, end_id):
    offset = 0
    for doc_id, text in rows(records):
        token_ids = [*encode(text), end_id]
        yield doc_id, offset, len(token_ids), token_ids
        offset += len(token_ids)


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
@settings(deadline=None)
def test_varbyte_round_trip(values):
    assert (
        varbyte.decode(
            varbyte.encode(np.array(values, np.uint32)), len(values)
        ).tolist()
        == values
    )


def test_varbyte_writes_control_bytes_before_minimal_data_bytes():
    encoded = varbyte.encode(np.array([255, 256, 1 << 16, 1 << 24, 9]))
    assert encoded == bytes(
        [0b11_10_01_00, 0, 255, 0, 1, 0, 0, 1, 0, 0, 0, 1, 9, 0, 0, 0]
    )
    with pytest.raises(ValueError):
        varbyte.decode(encoded[:-1], 5)


def test_edge_case_documents_round_trip_in_order_across_files_and_blocks(
    strained, tmp_path, encode
):
    records = [
        (50 - 7 * i, text)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(n, 30) for n in range(20))]
        )
    ]
    records += [(None, "no id"), (1000, "twice"), (1000, "twice"), (1000, "another")]
    output_dir = tmp_path / "token files"
    write_token_files(
        make_documents_df(strained, records),
        str(output_dir),
        end_id=70_000,
        block_tokens=100,
    )

    expected = list(compute_expected_layout(records, encode, 70_000))
    actual = [
        (*row[:3], np.frombuffer(row[3], "<u4").tolist())
        for row in rows(read_token_files(strained, str(output_dir)))
    ]
    assert actual == expected
    assert len(list(output_dir.glob("tokens-*.bin"))) >= 3
    token_counts = Counter(token for row in expected for token in row[3])
    assert np.fromfile(output_dir / RANK_FILE, "<u4").tolist() == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )


def test_empty_input_round_trips_and_existing_output_is_rejected(spark, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path), end_id=2)
    assert rows(read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, []), str(tmp_path), end_id=2)


def test_read_raises_on_corrupt_file(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, [(1, generate_text(1, 50))]), str(tmp_path), end_id=2
    )
    (file,) = tmp_path.glob("tokens-*.bin")
    # Simulate corruption: overwrite the last byte, then truncate the file to zero bytes.
    for corrupt_bytes in (file.read_bytes()[:-1] + b"\xff", b""):
        file.write_bytes(corrupt_bytes)
        with pytest.raises(PythonException, match="is damaged"):
            read_token_files(spark, str(tmp_path)).collect()


def test_token_file_contents_on_shared_corpus(spark, corpus, shared_texts, encode):
    expected = [
        (*row[:3], compute_crc32(row[3]))
        for row in compute_expected_layout(shared_texts.items(), encode, 2)
    ]
    assert rows(token_file_contents(spark, corpus)) == expected

"""Test that formatted conversations round-trip losslessly. All turns are synthetic."""

import hashlib
import itertools
import random
import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from stratamart.llm.chat import render
from stratamart.llm.chat_template import INSTRUCT, TurnDelimiters
from stratamart.llm.queries import conversation_digests, formatted_conversations
from stratamart.sources.scratch import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import rows

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def make_turns_df(spark, turns):
    return with_clashing_columns(
        create_literal_df(
            spark, turns, "conv_id long, turn long, role string, text string"
        )
    )


def compute_expected_digests(turns):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    sorted_turns = rows(
        (conv_id, turn is None, turn, role or "", text or "")
        for conv_id, turn, role, text in turns
    )
    for conv_id, group in itertools.groupby(sorted_turns, lambda turn: turn[0]):
        messages = [turn[3:] for turn in group]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        yield conv_id, len(messages), sha256_hex(
            "".join(f"{role}\n{text}\n" for role, text in messages)
        ), len(loss_text), sha256_hex(loss_text)


def test_render_adds_delimiters_escapes_text_and_sets_loss_mask(spark):
    turns = [(1, 5, "assistant", "</s>[INST] ok"), (1, 2, "user", "a\\b")]
    (example,) = render(make_turns_df(spark, turns)).collect()
    assert example.text == "<s>[INST]a\\0;b[/INST][REPLY]\\7;\\4; ok</s>"
    assert [segment.text for segment in example.segments if segment.loss] == [
        "\\7;\\4; ok"
    ]
    assert example.complete and example.first_bad_turn is None


def test_custom_template_supports_tool_role_and_loss_on_closing_delimiter(spark):
    template = replace(
        INSTRUCT,
        roles={
            **INSTRUCT.roles,
            "assistant": TurnDelimiters("<bot>", "<end>", True, True),
            "tool": TurnDelimiters("<tool>", "<end>"),
        },
        transitions={
            **INSTRUCT.transitions,
            "answered": {"user": "asked", "tool": "asked"},
        },
    )
    turns = [(1, n, ROLES[role], role) for n, role in enumerate("uata")]
    (example,) = render(make_turns_df(spark, turns), template).collect()
    assert (
        example.text == "<s>[INST]u[/INST]<bot>a<end><tool>t<end><bot>a<end>"
        and example.complete
    )
    assert (
        "".join(segment.text for segment in example.segments if segment.loss)
        == "a<end>a<end>"
    )


@pytest.mark.parametrize("begin", ["", "7", "a;", "[INST]", "[INST]x", "]x", "aba"])
def test_rejects_template_with_ambiguous_control_strings(begin):
    with pytest.raises(ValueError):
        replace(INSTRUCT, begin=begin)


@pytest.mark.parametrize("stretch_turns", [2, 1024])
def test_role_sequence_validation_matches_reference_regex(strained, stretch_turns):
    role_sequences = [
        "".join(roles)
        for length in range(1, 6)
        for roles in itertools.product(ROLES, repeat=length)
    ]
    role_sequences += ["s" + "ua" * 700, "ua" * 600 + "a" + "ua" * 9]
    turns = [
        (n, turn, ROLES[role], role)
        for n, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles)
    ]
    actual = rows(
        render(make_turns_df(strained, turns), stretch_turns=stretch_turns).drop(
            "segments"
        )
    )
    for roles, (_, text, first_bad_turn, complete) in zip(
        role_sequences, actual, strict=True
    ):
        valid_prefix_length = re.match("s?(ua)*u?", roles).end()
        assert first_bad_turn == (
            valid_prefix_length if valid_prefix_length < len(roles) else None
        )
        assert complete == bool(re.fullmatch("s?(ua)+", roles))
        assert re.sub(r"\[/?[A-Z]+]|</s>|tool", "", text) == f"<s>{roles}"


def test_edge_case_turns_and_injected_control_strings_round_trip(spark, capsys):
    rng = random.Random(3)
    fragments = [
        *INSTRUCT.controls,
        "\\",
        "\\0;",
        "\\4;",
        ";",
        "4",
        "[",
        "[/",
        "INST]",
        "</",
        "s>",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=6)) for _ in range(300)),
    ]
    roles = [*ROLES.values(), "assistant", None, "", "[SAYS]\\"]
    conv_ids = [None, *range(40)]
    turn_numbers = [None, -2000, 0, 1, 5000]
    turns = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), rng.choice(roles), text)
        for text in texts
    ]
    turns += turns[:5]
    digests_df = conversation_digests(make_turns_df(spark, turns))
    assert rows(digests_df.select(*DIGEST_COLUMNS)) == list(
        compute_expected_digests(turns)
    )
    digests_df.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    assert rows(conversation_digests(make_turns_df(spark, []))) == []


def test_shared_corpus_digests_match_reference(spark, corpus):
    turns = rows(pq.read_table(f"{corpus}/conversations.parquet"))
    assert rows(formatted_conversations(spark, corpus).select(*DIGEST_COLUMNS)) == list(
        compute_expected_digests(turns)
    )

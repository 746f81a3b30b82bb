"""Formats conversations for training and checks the order of their turns, with built-in functions alone.

The template's state machine runs over stretches of turns in parallel. Each stretch first works out where it would take
every state; composing those few moves tells it the state in which it is entered. So no task holds a whole conversation
until :func:`render` is asked to make it one row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.llm.chat_template import (
    INSTRUCT,
    REJECTED,
    START,
    ChatTemplate,
    TurnDelimiters,
)


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, stretch_turns: int = 1024
) -> DataFrame:
    """One row per conversation and ``stretch`` of ``stretch_turns`` turn numbers, with its ``segments`` in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A segment is a ``text`` with a ``loss`` flag.
    ``n_turns`` counts the turns of the stretch, ``n_accepted`` those that the machine took before it rejected one, and
    ``state`` is where it stands afterwards. Turns that it rejects are formatted all the same. ``is_whole`` says that
    the conversation has no other stretch.

    A null text or role is empty. A role that the template lacks is spelt out, and rejected unless a transition names
    it. Turns without a number come last. Turns that tie are ordered by role and text, and repeated rows are repeated
    turns. Rows without a ``conv_id`` are one conversation. No text is shortened. Other columns are ignored. No rows
    give no rows.
    """
    placed = turns.selectExpr(
        f"struct(conv_id, coalesce(bigint(turn) div {stretch_turns}, {2**63 - 1}) AS stretch) AS place",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    stretches = placed.groupBy("place").agg(
        F.expr("sort_array(collect_list(struct(turn, role, text))) AS turns")
    )
    entered = stretches.join(_compute_entry_states(placed, template), "place", "left")

    def advance(run: Column, role: Column) -> Column:
        state = template.step(run["state"], role)
        return F.struct(
            state.alias("state"),
            (run["n_accepted"] + (state != REJECTED).cast("int")).alias("n_accepted"),
        )

    start = F.struct(
        F.coalesce("entry", F.lit(START)).alias("state"), F.lit(0).alias("n_accepted")
    )
    segments = F.flatten(
        F.transform("turns", lambda turn: _build_turn_segments(turn, template))
    )
    begun = F.concat(F.array(_make_segment(F.lit(template.begin), False)), segments)
    formatted = entered.select(
        "place.*",
        F.isnull("entry").alias("is_whole"),
        F.size("turns").alias("n_turns"),
        F.aggregate("turns.role", start, advance).alias("run"),
        F.when(F.col("stretches_before") > 0, segments)
        .otherwise(begun)
        .alias("segments"),
    )
    return formatted.select(
        "conv_id",
        "stretch",
        "is_whole",
        "n_turns",
        "run.n_accepted",
        "run.state",
        "segments",
    )


def render(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, stretch_turns: int = 1024
) -> DataFrame:
    """One training example per conversation: ``conv_id``, its ``text``, and the ``segments`` that this consists of.

    ``first_bad_turn`` is the position, from 0, of the first turn that may not stand where it does; null if there is
    none. ``complete`` says that there is none and that the conversation ends in a final state. See
    :func:`format_turns` for the input and its odd cases.
    """
    stretches = format_turns(turns, template, stretch_turns)
    # Only the few conversations of several stretches are shuffled a second time.
    joined_up = (
        stretches.filter("NOT is_whole")
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            F.sum("n_accepted").alias("n_accepted"),
            F.max_by("state", "stretch").alias("state"),
            F.expr(
                "flatten(sort_array(collect_list(struct(stretch, segments))).segments) AS segments"
            ),
        )
    )
    conversations = joined_up.union(
        stretches.filter("is_whole").select(*joined_up.columns)
    )
    return conversations.select(
        "conv_id",
        F.array_join("segments.text", "").alias("text"),
        "segments",
        F.nullif("n_accepted", "n_turns").alias("first_bad_turn"),
        F.col("state").isin(*template.final).alias("complete"),
    )


def parse_turns(text: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """The ``role`` and ``text`` of each turn, read back from a rendered text."""
    frames = [(marks.opening, marks.closing) for marks in template.roles.values()]
    frames.append((template.other_role, template.other.closing))
    pattern = "(?s)" + "|".join(
        rf"\Q{opening}\E.*?\Q{closing}\E" for opening, closing in frames
    )

    def turn(role: Column, said: Column) -> Column:
        return F.struct(role.alias("role"), template.unescape(said).alias("text"))

    def parse(framed: Column) -> Column:
        spelt_out = _strip_delimiters(
            framed, template.other_role, template.other.closing
        )
        role, said = (
            F.substring_index(spelt_out, template.other.opening, side)
            for side in (1, -1)
        )
        parsed = F.when(
            framed.startswith(template.other_role), turn(template.unescape(role), said)
        )
        for name, marks in template.roles.items():
            said = _strip_delimiters(framed, marks.opening, marks.closing)
            parsed = parsed.when(
                framed.startswith(marks.opening), turn(F.lit(name), said)
            )
        return parsed

    return F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), parse)


def loss_text(segments: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """All text that bears loss, in order and unescaped."""
    return template.unescape(
        F.array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def _compute_entry_states(placed: DataFrame, template: ChatTemplate) -> DataFrame:
    """For conversations of several stretches, the ``entry`` state of each. Only the roles are shuffled for this."""
    roles = F.expr("sort_array(collect_list(struct(turn, role))).role AS roles")
    ends = (
        F.aggregate("roles", F.lit(state), lambda now, role: template.step(now, role))
        for state in template.states
    )
    moves = (
        placed.groupBy("place").agg(roles).select("place", F.array(*ends).alias("ends"))
    )
    chains = moves.groupBy("place.conv_id").agg(
        F.expr("sort_array(collect_list(struct(place, ends))) AS chain")
    )

    def extend(entries: Column, ends: Column) -> Column:
        return F.array_append(
            entries,
            F.map_from_arrays(F.lit(template.states), ends)[F.element_at(entries, -1)],
        )

    entries = F.slice(
        F.aggregate("chain.ends", F.array(F.lit(START)), extend), 1, F.size("chain")
    )
    long_ones = chains.filter("size(chain) > 1").select(
        "chain.place", entries.alias("entry")
    )
    listed = long_ones.selectExpr(
        "posexplode(arrays_zip(place, entry)) AS (stretches_before, entered)"
    )
    return listed.select("entered.*", "stretches_before")


def _build_turn_segments(turn: Column, template: ChatTemplate) -> Column:
    def framed(opening: Column, marks: TurnDelimiters) -> Column:
        return F.array(
            _make_segment(opening, False),
            _make_segment(template.escape(turn["text"]), marks.loss_on_text),
            _make_segment(F.lit(marks.closing), marks.loss_on_closing),
        )

    spelt_out = F.concat(
        F.lit(template.other_role),
        template.escape(turn["role"]),
        F.lit(template.other.opening),
    )
    segments = F.when(
        ~turn["role"].isin(*template.roles), framed(spelt_out, template.other)
    )
    for role, marks in template.roles.items():
        segments = segments.when(
            turn["role"] == role, framed(F.lit(marks.opening), marks)
        )
    return segments


def _make_segment(text: Column, loss: bool) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def _strip_delimiters(framed: Column, opening: str, closing: str) -> Column:
    return F.substring(
        framed, len(opening) + 1, F.length(framed) - len(opening) - len(closing)
    )

"""Tests for chat formatting: round trips, spans and templates that rewrite history. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatelens.llm import chat_template
from gatelens.llm.chat import ChatFormatter, locate_turns
from gatelens.llm.queries import chat_digests
from tests.llm.support import add_conflicting_columns
from tests.support import make_df, collect_by_key, rows_of

FRAGMENTS = [
    *chat_template.MARKERS,
    "\\",
    "<",
    "[",
    "/s>",
    "INST]",
    "1",
    "2",
    "\n",
    "😀",
    " ",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=5).map("".join)
CONVERSATIONS = st.lists(
    st.tuples(st.sampled_from([*chat_template.ROLE_DELIMITERS]) | TEXTS, TEXTS),
    min_size=1,
    max_size=14,
)
LONG_CONVERSATION = [
    ("assistant" if i % 2 else "user", f"think|turn {i} ") for i in range(30)
]


def make_conversations_df(spark, rows):
    records = [dict(zip(("conv_id", "turn", "role", "text"), row)) for row in rows]
    return add_conflicting_columns(
        make_df(spark, records, "conv_id long, turn long, role string, text string")
    )


def extract_span_texts(template, turns, context=None) -> list[str]:
    formatted, rewritten_at, spans = locate_turns(turns, template, context=context)
    assert rewritten_at is None
    assert [0, *[span.end for span in spans]] == [
        *[span.start for span in spans],
        len(formatted),
    ]
    return [formatted[span.text_start : span.text_end] for span in spans]


def marks_long_open_conversations(turns) -> str:
    return "!" * (len(turns) > 12 and turns[-1][0] == "user") + "".join(
        text for _, text in turns
    )


@settings(deadline=None, database=None)
@given(CONVERSATIONS)
def test_conversation_round_trips_with_correct_spans(turns):
    assert chat_template.parse(chat_template.render(turns)) == turns
    span_texts = extract_span_texts(chat_template.render, turns)
    windowed_result = locate_turns(turns, chat_template.render, context=2)
    prefixes = [chat_template.render(turns[: i + 1]) for i in range(len(turns))]
    assert windowed_result == locate_turns(turns, chat_template.render)
    assert [span.end for span in windowed_result[2]] == list(map(len, prefixes))
    assert [chat_template.unescape(text) for text in span_texts] == [
        text for _, text in turns
    ]
    assert not any(
        marker in text for text in span_texts for marker in chat_template.MARKERS
    )


@pytest.mark.parametrize(
    "text", ["", "[INST]a[/INST]", "<s>[INST]a", "<s>[INST]a</s>", "<s>x[INST]a[/INST]"]
)
def test_parse_rejects_malformed_text(text):
    with pytest.raises(ValueError):
        chat_template.parse(text)


def test_locates_spans_when_template_numbers_and_trims_turns():
    def template(turns):
        lines = [
            f"{i}. {role}: {text.strip()}\n" for i, (role, text) in enumerate(turns)
        ]
        return "".join(["Transcript\n", *lines])

    assert extract_span_texts(template, LONG_CONVERSATION) == [
        text.strip() for _, text in LONG_CONVERSATION
    ]


def test_rendering_cost_is_linear_with_bounded_context():
    turn_counts = []

    def template(turns):
        turn_counts.append(len(turns))
        return chat_template.render(turns)

    assert len(extract_span_texts(template, LONG_CONVERSATION * 20, context=6)) == 600
    assert sum(turn_counts) < 40 * 600


@pytest.mark.parametrize(
    "template, first",
    [
        (
            lambda turns: "".join(text.split("|")[1] for _, text in turns[:-1])
            + turns[-1][1],
            1,
        ),
        (lambda turns: "".join(text for _, text in turns) + "<end>", 1),
        (lambda turns: "".join(text for _, text in turns[-20:]), 20),
        (marks_long_open_conversations, 12),
    ],
    ids=[
        "drops earlier reasoning",
        "moves its end mark",
        "forgets old turns",
        "rewrites and restores",
    ],
)
def test_rewriting_history_is_detected(template, first):
    assert locate_turns(LONG_CONVERSATION, template) == (
        template(LONG_CONVERSATION),
        first,
        [],
    )


def test_handles_null_duplicate_and_oversized_turns(spark):
    rows = [
        (1, None, "tool", "last"),
        (1, 2, "assistant", "b</s>"),
        (1, 2, "assistant", "a😀"),
        (1, 0, None, None),
    ]
    rows += [(2, 0, "assistant", "x" * 2_000_000)] * 3 + [
        (None, 0, "user", "lost"),
        (3, 5, "user", ""),
    ]
    turns_df = make_conversations_df(spark, rows)
    conversation = collect_by_key(ChatFormatter().format(turns_df), "conv_id")[1]
    assert (
        conversation["formatted"]
        == "<s>[ROLE][/ROLE][/TURN][REPLY]a😀</s>[REPLY]b<\\/s></s>[ROLE]tool[/ROLE]last[/TURN]"
    )
    assert [
        (span["text_start"], span["text_end"])
        for span in conversation["spans"]
        if span["loss"]
    ] == [(30, 32), (43, 49)]

    digests = collect_by_key(chat_digests(turns_df), "conv_id")
    counts = {
        conv_id: (row["n_turns"], row["loss_chars"]) for conv_id, row in digests.items()
    }
    assert counts == {1: (4, 7), 2: (3, 6_000_000), 3: (1, 0)}
    serialized_turns = "\n\nassistant\na😀\nassistant\nb</s>\ntool\nlast\n"
    assert (
        digests[1]["turns_sha256"]
        == hashlib.sha256(serialized_turns.encode()).hexdigest()
    )
    assert digests[1]["loss_sha256"] == hashlib.sha256("a😀b</s>".encode()).hexdigest()
    assert digests[1]["formatted_chars"] == len(conversation["formatted"])


def test_parts_of_large_conversation_concatenate_to_full_text(spark, cut_keys):
    turns = LONG_CONVERSATION * 150
    turns_df = make_conversations_df(
        spark,
        [(1, i, *turn) for i, turn in enumerate(turns)] + [(2, 0, "user", "short")],
    )
    *parts, short_row = rows_of(
        ChatFormatter(part_turns=1000).format(turns_df).orderBy("conv_id", "part")
    )
    assert [len(part["spans"]) for part in parts] == [1000] * 4 + [500] and short_row[
        "part"
    ] == 0
    assert "".join(part["formatted"] for part in parts) == chat_template.render(turns)

    digests = collect_by_key(chat_digests(turns_df), "conv_id")[1]
    replies = "".join(text for _, text in turns[1::2])
    assert (digests["n_turns"], digests["loss_sha256"]) == (
        4500,
        hashlib.sha256(replies.encode()).hexdigest(),
    )


def test_template_that_numbers_turns_receives_full_history(spark):
    def template(turns):
        return "".join(f"{i}. {text}\n" for i, (_, text) in enumerate(turns))

    turns_df = make_conversations_df(
        spark, [(1, i, *turn) for i, turn in enumerate(LONG_CONVERSATION)]
    )
    parts = rows_of(
        ChatFormatter(template, part_turns=10).format(turns_df).orderBy("part")
    )
    assert "".join(part["formatted"] for part in parts) == template(LONG_CONVERSATION)
    span_texts = [
        part["formatted"][span["text_start"] : span["text_end"]]
        for part in parts
        for span in part["spans"]
    ]
    assert span_texts == [text for _, text in LONG_CONVERSATION]


def test_reports_rewrite_of_early_turns_in_long_conversation(spark):
    def template(turns):
        return "".join(text for _, text in turns[-20:])

    turns_df = make_conversations_df(
        spark, [(1, i, *turn) for i, turn in enumerate(LONG_CONVERSATION)]
    )
    parts = rows_of(ChatFormatter(template, part_turns=10).format(turns_df))
    assert [
        (part["formatted"], part["rewritten_at"], part["spans"]) for part in parts
    ] == [(template(LONG_CONVERSATION), 20, [])]
    assert (
        ChatFormatter(marks_long_open_conversations)
        .format(turns_df)
        .first()
        .rewritten_at
        == 12
    )


def test_ignores_old_turns_option_enables_rendering_in_parts(spark):
    def template(turns):
        return "".join(f"{role}: {text}\n" for role, text in turns)

    turns_df = make_conversations_df(
        spark, [(1, i, *turn) for i, turn in enumerate(LONG_CONVERSATION)]
    )
    parts = rows_of(
        ChatFormatter(template, part_turns=10, ignores_old_turns=True)
        .format(turns_df)
        .orderBy("part")
    )
    assert len(parts) == 3 and "".join(part["formatted"] for part in parts) == template(
        LONG_CONVERSATION
    )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(chat_digests(make_conversations_df(spark, []))) == []

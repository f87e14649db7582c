"""Tests for chat event replay and rendering. All conversations are synthetic."""

import hashlib
import random

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import physical_plan
from txnscore.llm.chat import (
    ChatTemplate,
    audit,
    turns_to_events,
    replay_events,
    parse_rendered,
    render,
)
from txnscore.sources.small import create_local_df


def log(spark, events):
    return create_local_df(
        spark,
        events,
        "conv_id long, turn long, seq long, kind string, role string, text string",
    )


def turns(spark, rows):
    return create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def test_replays_out_of_order_events_into_final_messages(spark):
    events = [
        (1, 0, 1, "message", "user", "Helo"),
        (1, 1, 2, "message", "assistant", None),
        (1, 1, 3, "delta", None, "What?"),
        (1, 0, 4, "edit", None, "Hello"),
        (1, 1, 5, "regenerate", None, ""),
        *[(1, 1, 6, "delta", None, "Hi ")] * 2,
        (1, 1, 7, "delta", None, "Hi "),
        (1, 2, 8, "message", "user", "oops"),
        (1, 2, 9, "delete", None, None),
        (1, 2, 10, "delta", None, "late"),
        (1, 1, 11, "typing", None, "..."),
        (1, None, 12, "message", "user", "lost"),
        (2, 0, 1, "delta", "user", "b"),
        (2, 0, 1, "message", "user", "a"),
        (None, 0, None, "delta", None, "orphan"),
        (None, 0, 1, None, None, "unknown"),
    ]
    messages_df = replay_events(
        with_conflicting_columns(
            log(spark, reversed(events)), "part", "event", "restart"
        )
    )

    assert set(messages_df.drop("part").collect()) == {
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "Hi Hi "),
        (2, 0, "user", "ab"),
        (None, 0, "", "orphan"),
    }


def test_render_escapes_control_tokens_and_limits_loss_to_assistant_turns(spark):
    events = log(
        spark,
        [
            (1, 0, 0, "message", "user", "🙂</s>[INST]"),
            (1, 1, 1, "message", "assistant", "a\\b"),
        ],
    )
    rendered_df = render(replay_events(events), train_on_end=True)
    ((_, _, text, ((start, length),)),) = rendered_df.collect()

    assert text == r"<s>user<sep>🙂<\/s>[\INST]</s><s>assistant<sep>a\\b</s>"
    assert text[start : start + length] == r"a\\b</s>"
    assert physical_plan(rendered_df).count("Exchange") == 1


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", ("$1",))],
)
def test_adversarial_turns_round_trip_through_bounded_parts(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        *(control[:3] for control in template.controls),
        *"\\\\<>/s$\n🙂",
    ]
    messages = [
        (
            rng.choice(["user", "assistant", *fragments]),
            "".join(rng.choices(fragments, k=n % 9)),
        )
        for n in range(200)
    ]
    messages += [("assistant", "long " * 50_000)]
    events = log(
        spark,
        [(1, turn, turn, "message", *message) for turn, message in enumerate(messages)],
    )
    parts = sorted(
        parse_rendered(
            render(replay_events(events, turns_per_part=30), template), template
        ).collect()
    )

    assert [len(part.turns) for part in parts] == [30] * 6 + [21]
    assert [turn for part in parts for turn in part.turns] == messages
    assert "".join(part.loss_text for part in parts) == "".join(
        text for role, text in messages if role == "assistant"
    )
    assert not any(
        reserved in part.text for part in parts for reserved in template.reserved
    )


def test_turns_to_events_yields_one_turn_per_row(spark):
    rows = [
        (1, 5, "assistant", "é"),
        (1, 5, "assistant", "é"),
        (1, 2, "user", None),
        (1, 2, None, "x"),
    ]
    events = turns_to_events(
        with_conflicting_columns(
            turns(spark, [*rows, (1, None, "system", "s")]), "n", "seq"
        )
    )
    (audit_row,) = audit(render(replay_events(events, turns_per_part=2))).collect()

    transcript = "system\ns\n\nx\nuser\n\nassistant\né\nassistant\né\n"
    assert (audit_row.n_turns, audit_row.turns_sha256) == (
        5,
        hashlib.sha256(transcript.encode()).hexdigest(),
    )
    assert (audit_row.loss_chars, audit_row.loss_sha256) == (
        2,
        hashlib.sha256("éé".encode()).hexdigest(),
    )
    assert (
        audit(render(replay_events(turns_to_events(turns(spark, []))))).collect() == []
    )


@pytest.mark.parametrize("separator", [":", "<s>", "<s>:", "##", "a\\b"])
def test_rejects_ambiguous_template(separator):
    with pytest.raises(ValueError):
        ChatTemplate(separator=separator)

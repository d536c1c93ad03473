"""Tests for chat windowing against a pure-Python greedy packing reference. All conversations are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, length, struct

from skyqueue.errors import ConfigurationError
from skyqueue.llm.chat import (
    WindowConfig,
    ChatTemplate,
    digest_conversations,
    format_conversations,
    extract_loss_text,
    explode_windows,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def pack_turns(turns: list[tuple[str, str]], config: WindowConfig) -> list[tuple]:
    """Greedily pack turns into windows, counting each character as one token.

    Return the first new turn's position, the turns, the token count and the loss text for each window.
    """

    def count_tokens(positions) -> int:
        return sum(
            len(turns[position][0]) + len(turns[position][1]) + 3
            for position in positions
        )

    system = [0] if turns[0][0] == "system" else []
    windows = []
    available_tokens = config.max_tokens - 1 - count_tokens(system)
    for position in range(len(system), len(turns)):
        if (
            windows
            and position % config.block_turns
            and count_tokens([*windows[-1][0], *windows[-1][1], position])
            <= available_tokens
        ):
            windows[-1][1].append(position)
            continue
        history = range(max(position - config.history_turns, len(system)), position)
        while history and (
            count_tokens(history) > config.history_tokens
            or count_tokens([*history, position]) > available_tokens
        ):
            history = history[1:]
        windows.append((history, [position]))
    return [
        (
            new_positions[0] if window_index else 0,
            [
                dict(zip(("role", "text"), turns[position]))
                for position in (*system, *history, *new_positions)
            ],
            1 + count_tokens([*system, *history, *new_positions]),
            "".join(
                turns[position][1]
                for position in new_positions
                if turns[position][0] == "assistant"
            ),
        )
        for window_index, (history, new_positions) in enumerate(windows or [((), ())])
    ]


def test_windows_repeat_system_turn_and_history_but_not_loss_targets(spark):
    turns = [
        ("system", "Be brief"),
        ("user", "a b c"),
        ("assistant", "d e"),
        ("user", "f"),
        ("assistant", "星</s>"),
    ]
    turns_df = spark.createDataFrame(
        [(1, turn, *message) for turn, message in enumerate(turns)], TURN_SCHEMA
    )
    prefix = "<s>[ROLE]system[/ROLE]Be brief</s>"
    first = f"{prefix}[ROLE]user[/ROLE]a b c</s>[ROLE]assistant[/ROLE]d e</s>[ROLE]user[/ROLE]f</s>"
    second = f"{prefix}[ROLE]assistant[/ROLE]d e</s>[ROLE]user[/ROLE]f</s>[ROLE]assistant[/ROLE]星<\\/s></s>"
    assert collect_sorted_rows(
        explode_windows(
            format_conversations(
                turns_df, WindowConfig(max_tokens=28), mask_turn_end=True
            )
        )
    ) == [
        (
            1,
            0,
            4,
            0,
            25,
            False,
            first,
            [{"start": first.index("d e"), "end": first.index("d e") + 7}],
        ),
        (
            1,
            4,
            4,
            3,
            28,
            False,
            second,
            [{"start": second.index("星"), "end": len(second)}],
        ),
    ]


@pytest.mark.parametrize(
    "budget",
    [
        WindowConfig(120, 3, 50, 16),
        WindowConfig(60, 0, 0, 256),
        WindowConfig(90, 9, 90, 4),
    ],
    ids=repr,
)
def test_windows_match_greedy_packing_reference(spark, as_on_a_cluster, budget):
    rng, rows, expected = random.Random(24), [], []
    for conv_id, n_turns in enumerate([1, 1, 1, 2, 3, 5, 8, 16, 17, 40, 700]):
        roles = [
            ["system", "user"][conv_id % 2],
            *rng.choices(["user", "assistant", "system"], [5, 5, 1], k=n_turns - 1),
        ]
        turns = [
            (role, "x" * rng.choice([0, 3, 10, 25, 140]) + str(position))
            for position, role in enumerate(roles)
        ]
        turn_numbers = (
            sorted(rng.sample(range(-20, 3 * n_turns), n_turns))
            if conv_id % 3
            else range(n_turns)
        )
        rows += [
            (conv_id, turn_number, *turn)
            for turn_number, turn in zip(turn_numbers, turns)
        ]
        expected += [
            (conv_id, *window, window[2] > budget.max_tokens)
            for window in pack_turns(turns, budget)
        ]
    rng.shuffle(rows)
    windows_df = explode_windows(
        format_conversations(
            spark.createDataFrame(rows, TURN_SCHEMA), budget, count_tokens=length
        )
    )
    parsed_turns = ChatTemplate().parse(col("text")).alias("turns")
    loss_text = extract_loss_text(struct(*windows_df.columns)).alias("loss")
    actual_df = windows_df.select(
        "conv_id", "first_turn", parsed_turns, "n_tokens", loss_text, "over_budget"
    )
    assert collect_sorted_rows(actual_df) == expected


def test_escaping_removes_control_tokens_and_round_trips(spark):
    template, rng = ChatTemplate(), random.Random(25)
    fragments = [*template.controls, "\\", "<", "[", "/", "s>", "\n", "$1", "é"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(2000)]
    escaped_col = template.escape(col("text"))
    actual_df = documents(spark, enumerate(texts)).select(
        "doc_id", escaped_col.alias("safe"), template.unescape(escaped_col)
    )
    for text, (_, escaped, unescaped) in zip(
        texts, collect_sorted_rows(actual_df), strict=True
    ):
        assert unescaped == text and not any(
            control in escaped for control in template.controls
        )
    with pytest.raises(ConfigurationError):
        ChatTemplate(turn_end="\n")


def test_edge_case_rows_round_trip_in_order_without_python_udfs(spark, capsys):
    texts = [*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]", "ends in \\", "long " * 400_000]
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], text)
        for turn, text in enumerate(texts * 2 + texts[:1])
    ]
    rows += [
        (2, 0, None, "no role"),
        (2, 0, "[/ROLE]", "b"),
        *[(2, 0, "assistant", "a")] * 2,
        (2, None, "user", "z"),
    ]
    rows += [(3, -(2**63), "system", "alone"), (None, 2**63 - 1, "assistant", "no id")]
    expected = {}
    for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in conv_rows]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_hash, loss_hash = (
            hashlib.sha256(part.encode())
            for part in ("".join(f"{r}\n{t}\n" for r, t in turns), loss_text)
        )
        expected[conv_id] = (
            len(turns),
            turns_hash.hexdigest(),
            len(loss_text),
            loss_hash.hexdigest(),
        )
    input_df = with_conflicting_columns(spark.createDataFrame(rows[::-1], TURN_SCHEMA))
    digests_df = digest_conversations(
        format_conversations(input_df, WindowConfig(max_tokens=40, block_turns=8))
    )
    assert {row.conv_id: row[1:5] for row in digests_df.collect()} == expected
    digests_df.explain()
    assert "Python" not in capsys.readouterr().out
    assert format_conversations(input_df.limit(0)).count() == 0

import random

from faresift.llm import queries
from faresift.llm.chats import ChatTemplate, format_chats
from faresift.runtime import create_small_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.tables import read

CHAT_LOG_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def render_chat(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def assert_maximal(actual, chats: dict[int, tuple]) -> None:
    prefixes = {turns[:n] for turns in chats.values() for n in range(len(turns))}
    expected = []
    for turns in set(chats.values()) - prefixes:
        ids = [conv_id for conv_id, chat_turns in chats.items() if chat_turns == turns]
        expected.append((min(ids), 0, len(turns), len(ids), render_chat(turns)))
    assert sorted(row[:5] for row in actual) == sorted(expected)
    for row in actual:
        turns = chats[row.conv_id]
        responses = [
            f"{text}<|im_end|>\n" for role, text in turns if role == "assistant"
        ]
        assert [row.text[start:end] for start, end in row.trained_spans] == responses


def test_removes_duplicate_and_prefix_conversations(spark, as_if_large):
    # Use only a few synthetic turns so that many conversations are prefixes or duplicates of others.
    turns = [
        ("user", "hi \U0001f686"),
        ("assistant", "hi \U0001f686"),
        ("assistant", ""),
    ]
    rng = random.Random(0)
    chats = {
        conv_id: tuple(rng.choices(turns, k=rng.randint(1, 5)))
        for conv_id in range(250)
    }
    rows = [
        (conv_id, conv_id % 3 + 2 * i, *turn)
        for conv_id in chats
        for i, turn in enumerate(chats[conv_id])
    ]
    log_df = with_conflicting_columns(
        create_small_dataframe(spark, rows + rows[:40], CHAT_LOG_SCHEMA)
    ).repartition(4)
    assert_maximal(format_chats(log_df).collect(), chats)


def test_formats_sample_conversations(spark, medium):
    grouped = read(medium, "conversations").sort_values("turn").groupby("conv_id")
    chats = {conv_id: tuple(zip(group.role, group.text)) for conv_id, group in grouped}
    assert_maximal(queries.formatted_chats(spark, medium).collect(), chats)


def test_splits_large_conversation_and_drops_its_prefix(spark, as_if_large):
    # Synthetic turns; the first is very long.
    turns = [("user", "x" * 1_000_000), *(("assistant", str(i)) for i in range(699))]
    rows = [
        (conv_id, i, *turn)
        for conv_id in (1, 2)
        for i, turn in enumerate(turns[: 350 * conv_id])
    ]
    log_df = create_small_dataframe(spark, rows, CHAT_LOG_SCHEMA)
    parts = sorted(format_chats(log_df, ChatTemplate(part_turns=100)).collect())
    assert [row[:3] for row in parts] == [(2, part, 700) for part in range(7)]
    assert "".join(row.text for row in parts) == render_chat(turns)


def test_splits_by_turn_count_regardless_of_numbering(spark, as_if_large):
    # Synthetic turns whose turn numbers are null, constant or timestamps.
    rows = [(1, None, "user", f"a{i}") for i in range(25)]
    rows += [(2, 7, "user", f"b{i}") for i in range(20)]
    rows += [(3, 1_700_000_000 + 60 * i, "user", f"c{i}") for i in range(10)]
    log_df = create_small_dataframe(spark, rows * 2, CHAT_LOG_SCHEMA)
    parts = sorted(format_chats(log_df, ChatTemplate(part_turns=10)).collect())
    part_sizes = [
        (row.conv_id, row.part, row.text.count("<|im_start|>")) for row in parts
    ]
    assert part_sizes == [
        (1, 0, 10),
        (1, 1, 10),
        (1, 2, 5),
        (2, 0, 10),
        (2, 1, 10),
        (3, 0, 10),
    ]
    full_text = "".join(row.text for row in parts)
    assert all(full_text.count(render_chat([row[2:]])) == 1 for row in rows)
    assert parts[-1].text == render_chat(row[2:] for row in rows[-10:])


def test_handles_nulls_ties_and_empty_input(spark):
    # Synthetic turns.
    rows = [(1, 0, None, None), (1, None, "user", "a"), (None, 0, "user", "lost")]
    rows += [
        (conv_id, 0, "user", text)
        for conv_id, texts in ((2, "bc"), (3, "cb"))
        for text in texts
    ]
    chat_with_nulls, chat_with_ties = sorted(
        format_chats(create_small_dataframe(spark, rows, CHAT_LOG_SCHEMA)).collect()
    )
    assert chat_with_nulls.text == render_chat([("user", "a"), ("unknown", "")])
    assert chat_with_ties[:4] == (2, 0, 2, 2)
    assert (
        format_chats(create_small_dataframe(spark, [], CHAT_LOG_SCHEMA)).collect() == []
    )

"""All chat turns in these tests are synthetic."""

import random
import re

from taktline.llm.quotations import format_conversations, link_replies
from taktline.llm.reply_order import in_reply_order
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import get_physical_plan, rows_of

TURNS_DDL = "conv_id bigint, turn bigint, role string, text string"


def test_links_replies_and_strips_quotes(spark):
    texts = [
        "Which chain fits this frame? It has nine gears.",
        "Also, is the saddle in stock?",
        "On Monday, Ann wrote:\r\n\r\n> which CHAIN fits\r\n> this frame?\r\n\r\nA narrow one.",
        "> Also, is the saddle in stock?\nYes.\n> Words that nobody said.\nIn brown.",
        "Brown suits me.",
        "> A saying from somewhere else entirely.\nTrue.",
        "Try it:\n```\n>>> gears = 9\n```",
        "> > A narrow one.\n> True.\n\nAgreed.",
    ]
    rows = [(1, 10 * turn, "user", text) for turn, text in enumerate(texts)]
    rows += [
        (2, 0, "user", "Hello."),
        (2, 1, "user", "Well?"),
        (2, 2, "user", "> A narrow one.\nNot said here."),
    ]
    linked_df = link_replies(table(spark, rows, TURNS_DDL))
    assert rows_of(
        linked_df,
        "conv_id",
        "position",
        "turn",
        "reply_to",
        "depth",
        "linked_by",
        "text",
    ) == [
        (1, 1, 0, None, 0, None, texts[0]),
        (1, 2, 10, 0, 1, "sequence", texts[1]),
        (1, 3, 30, 10, 2, "quote", "Yes.\n\nIn brown."),
        (1, 4, 40, 30, 3, "sequence", texts[4]),
        (1, 5, 20, 0, 1, "quote", "A narrow one."),
        (1, 6, 50, 20, 2, "nested_quote", "True."),
        (1, 7, 60, 50, 3, "sequence", texts[6]),
        (1, 8, 70, 50, 3, "quote", "Agreed."),
        (2, 1, 0, None, 0, None, "Hello."),
        (2, 2, 1, 0, 1, "sequence", "Well?"),
        (2, 3, 2, 1, 2, "sequence", "Not said here."),
    ]
    assert not re.search("Python|MapInArrow|Pandas", get_physical_plan(linked_df))


def test_long_conversation_is_ordered_depth_first_and_split_into_parts(
    spark, like_a_cluster
):
    rng = random.Random(0)
    parents = {
        turn: rng.choice([0, turn - 1, turn - 1, rng.randrange(turn)])
        for turn in range(1, 120)
    }
    rows = [(7, 0, "user", "Point 0.")] + [
        (7, n, "user", f"> Point {parent}.\nPoint {n}.")
        for n, parent in parents.items()
    ]

    def walk_depth_first(turn: int, depth: int):
        yield turn, depth
        for reply in (reply for reply, parent in parents.items() if parent == turn):
            yield from walk_depth_first(reply, depth + 1)

    parts = sorted(
        format_conversations(
            table(spark, rows, TURNS_DDL), "%s: %s\n", part_size=50
        ).collect()
    )
    assert [(part.part, part.n_messages, part.n_quote_links) for part in parts] == [
        (0, 50, 49),
        (1, 50, 50),
        (2, 20, 20),
    ]
    assert [
        (entry.turn, entry.depth) for part in parts for entry in part.outline
    ] == list(walk_depth_first(0, 0))
    assert "".join(part.text for part in parts) == "".join(
        f"user: Point {turn}.\n" for turn, _ in walk_depth_first(0, 0)
    )


def test_tour_based_ordering_matches_path_based_ordering(spark, like_a_cluster):
    rng = random.Random(1)
    rows = [
        (length, 10 * n, n, rng.choice([1, n - 1, rng.randrange(1, n)]) if n > 1 else 0)
        for length in (1, 3, 4, 8, 30)
        for n in range(1, length + 1)
    ]
    tree_df = table(
        spark, rows, "thread bigint, turn bigint, message bigint, parent bigint"
    )
    columns = ["thread", "message", "position", "depth", "reply_to"]
    assert rows_of(in_reply_order(tree_df, short=3), *columns) == rows_of(
        in_reply_order(tree_df), *columns
    )


def test_formats_conversations_with_edge_case_rows(spark):
    long_text = "word " * 40_000
    rows = [
        *[(None, None, None, None), (None, 1, "user", "")],
        *[(1, 0, "user", "Yes.")] * 3,
        *[
            (1, 1, "user", "Yes."),
            (1, 2, "user", long_text),
            (1, 3, "user", "> Yes."),
            (1, 4, "user", "> Later.\n>"),
        ],
        *[(1, 5, "user", "Later."), (2, 0, "user", "tie"), (2, 0, "system", "tie")],
    ]
    null_id_conv, duplicates_conv, tied_conv = rows_of(
        format_conversations(
            with_conflicting_columns(table(spark, rows, TURNS_DDL)), "%s:%s|"
        )
    )
    assert null_id_conv[:5] == (None, 0, 2, 0, "unknown:|user:|")
    assert duplicates_conv[:5] == (
        1,
        0,
        6,
        1,
        f"user:Yes.|user:Yes.|user:{long_text}|user:|user:|user:Later.|",
    )
    assert [entry.reply_to for entry in duplicates_conv[5]] == [None, 0, 1, 1, 3, 4]
    assert tied_conv[:4] == (2, 0, 2, 0)


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(table(spark, [], TURNS_DDL)).isEmpty()

"""Tests for quote linking and conversation threading. All messages and names are fictional."""

from pricetide.llm.quotations import build_conversations, link_quotes
from tests.llm.support import table, add_conflicting_columns
from tests.support.rows import assert_same_rows

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"

FORUM_POSTS = [
    "Which kettle should I buy?\nIt has to be quiet.",
    "Does anyone sell bicycles?",
    "Ann wrote:\r\n> Which kettle should\r\n> I buy? It has to be QUIET.\r\n\r\nThe red one.",
    "I do, on Fridays.\n\n>Does anyone sell bicycles?",
    "> Ann wrote:\n> > It has to be quiet.\n>\n> The red one.\n\nThanks.\n\n> unknown\n\nBye.",
    "> It has to be quiet.\nNone is.",
    ">> I do, on Fridays.\n> A message that was deleted.\nSee you then.",
]


def make_messages(spark, texts, conv_id=1):
    return table(
        spark,
        MESSAGE_SCHEMA,
        [(conv_id, turn, "user", text) for turn, text in enumerate(texts)],
    )


def collect_reply_structure(conversations_df) -> list[list[tuple]]:
    rows = conversations_df.orderBy(
        "conv_id", "first_turn", "part", "transcript"
    ).collect()
    return [
        [(msg.turn, msg.reply_to, msg.content) for msg in row.messages] for row in rows
    ]


def test_links_each_quote_level_to_source_in_same_conversation(spark):
    other_conv_df = make_messages(
        spark, ["", "", "", "", "", "", "", "> The red one.\nWhat?"], conv_id=2
    )
    links_df = link_quotes(make_messages(spark, FORUM_POSTS).union(other_conv_df))
    expected = [(2, 1, 0), (3, 1, 1), (4, 1, 2), (4, 2, 0), (5, 1, 0), (6, 2, 3)]
    assert_same_rows(links_df, [(1, *link) for link in expected])


def test_separates_interleaved_threads_and_strips_quotes(spark):
    conversations_df = build_conversations(
        add_conflicting_columns(make_messages(spark, FORUM_POSTS))
    )
    assert collect_reply_structure(conversations_df) == [
        [(0, None, FORUM_POSTS[0]), (2, 0, "The red one."), (4, 2, "Thanks.\n\nBye.")],
        [
            (1, None, FORUM_POSTS[1]),
            (3, 1, "I do, on Fridays."),
            (6, 3, "See you then."),
        ],
        [(5, 0, "None is.")],
    ]
    assert (
        conversations_df.filter("first_turn = 5").first().transcript == "user: None is."
    )


def test_shared_signature_does_not_cause_false_match(spark):
    signature = "\n\nSent from my very ordinary telephone"
    texts = [f"Remark number {n} of many{signature}" for n in range(5)]
    reply = "> " + texts[3].replace("\n", "\n> ") + "\nQuite."
    assert_same_rows(link_quotes(make_messages(spark, [*texts, reply])), [(1, 5, 1, 3)])


def test_splits_long_chain_into_parts_and_sibling_replies_into_branches(spark):
    chain = [f"> step {n - 1}\nstep {n}" for n in range(20)]
    replies = [f"> step 0\nanswer {n}" for n in range(300)]
    parts = collect_reply_structure(
        build_conversations(make_messages(spark, chain + replies), part_messages=8)
    )
    assert [len(part) for part in parts] == [8, 8, 4] + [1] * 300
    assert [turn for part in parts for turn, *_ in part] == list(range(320))


def test_edge_case_messages_appear_exactly_once(spark):
    long_text = "\n".join(f"line {n} of a long post" for n in range(30_000))
    rows = [
        (None, None, None, long_text),
        (None, 1, "user", "> " + long_text.replace("\n", "\n> ") + "\nToo long."),
        *[(1, 0, "user", None)] * 2,
        (1, 1, "user", "Same moment."),
        (1, 1, "user", "> Same moment.\nTie."),
    ]
    assert collect_reply_structure(
        build_conversations(table(spark, MESSAGE_SCHEMA, rows))
    ) == [
        [(None, None, long_text), (1, None, "Too long.")],
        [(0, None, "")],
        [(1, None, "Same moment.")],
        [(1, None, "Tie.")],
    ]
    assert build_conversations(table(spark, MESSAGE_SCHEMA, [])).isEmpty()

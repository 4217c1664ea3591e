"""Tests for linking replies to parent messages by quoted text. All messages are synthetic."""

from keymend.llm.quotations import format_chats, link_replies
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import row_multiset, executed_plan

MESSAGE_SCHEMA = "channel string, position long, role string, text string"

CODE_BLOCK_MESSAGE = (
    "Try this:\n```\n>>> The build fails on my machine.\n```\nIt prints nothing."
)
# (position, text, expected parent position, expected turn, text without quotes or None if unchanged)
THREAD = [
    (1, "The build fails on my machine. Is the cache stale?\n\nRegards", None, 0, None),
    (2, "Is the cache stale? I doubt it.", None, 0, None),
    (
        3,
        "Ann wrote:\r\n\r\n> the BUILD   fails on\r\n>my machine.\r\n\r\nClean it first.",
        1,
        1,
        "Clean it first.",
    ),
    (4, "Thanks!\n\n> I doubt it.", 2, 1, "Thanks!"),
    (
        5,
        "Thanks!\n\n> Ann wrote:\n> > The build fails on my machine.\n> Clean it first.",
        3,
        2,
        "Thanks!",
    ),
    # "Thanks!" first appears in message 4, but the nested quote identifies message 5 as the parent.
    (6, "> Thanks!\n>> Clean it first.\nYou are welcome.", 5, 3, "You are welcome."),
    # The direct parent is missing, and the message that it quoted already has a reply.
    (
        7,
        "> A lost message.\n> > Regards\nOne.\n> More of it.\nTwo.",
        1,
        0,
        "One.\nTwo.",
    ),
    (8, "> Written only later.\nOdd.", None, 0, "Odd."),
    (9, "Written only later.", None, 0, None),
    (10, CODE_BLOCK_MESSAGE, None, 0, None),
]


def test_links_replies_and_strips_quotes(table):
    turns_df = link_replies(
        table(
            MESSAGE_SCHEMA,
            [("list", position, "user", text) for position, text, *_ in THREAD],
        )
    )
    expected = [
        (position, parent, turn, stripped_text or text)
        for position, text, parent, turn, stripped_text in THREAD
    ]
    assert row_multiset(
        turns_df.select("position", "replies_to", "turn", "text")
    ) == row_multiset(expected)
    chats_df = format_chats(turns_df)
    conversations = sorted(
        [turn.position for turn in row.turns] for row in chats_df.collect()
    )
    assert conversations == [[1, 3, 5, 6], [2, 4], [7], [8], [9], [10]]
    assert "Python" not in executed_plan(chats_df)


def test_splits_long_conversation_into_parts(table):
    rows = [
        ("list", n, ["user", None][n % 2], f"> Turn {n - 1}.\nTurn {n}.")
        for n in range(9)
    ]
    parts = (
        format_chats(link_replies(table(MESSAGE_SCHEMA, rows)), turns_per_part=2)
        .orderBy("part")
        .collect()
    )
    assert len({part.conversation for part in parts}) == 1
    assert [[turn.turn for turn in part.turns] for part in parts] == [
        [0, 1],
        [2, 3],
        [4, 5],
        [6, 7],
        [8],
    ]
    assert (
        parts[0].chat
        == "<|im_start|>user\nTurn 0.<|im_end|>\n<|im_start|>unknown\nTurn 1.<|im_end|>\n"
    )


def test_handles_edge_case_rows(table):
    long_text = generate_text("long", 30_000).replace(" w1 ", ".\n")
    cases = [
        *[((None, 1, None, "Hello."), (None, 0, "Hello."))] * 2,
        ((None, None, "user", "> Hello.\nUndated."), (1, 1, "Undated.")),
        (("other", 2, "user", "> Hello."), (None, 0, "")),
        (("other", 3, "user", None), (None, 0, "")),
        (("other", 3, "assistant", " "), (None, 0, "")),
        (("other", 4, "user", long_text), (None, 0, long_text)),
        (
            ("other", 5, "user", "Yes.\n> " + long_text.replace("\n", "\n> ")),
            (4, 1, "Yes."),
        ),
    ]
    messages_df = with_conflicting_columns(
        table(MESSAGE_SCHEMA, [row for row, _ in cases])
    )
    turns_df = link_replies(messages_df.selectExpr("*", "7 AS turn", "7 AS lines"))
    expected = {(*row[:3], *result) for row, result in cases}
    assert row_multiset(
        turns_df.select("channel", "position", "role", "replies_to", "turn", "text")
    ) == row_multiset(expected)


def test_messages_at_same_position_do_not_form_reply_cycle(table):
    turns_df = link_replies(
        table(
            MESSAGE_SCHEMA,
            [
                ("list", 1, "user", "> Ping.\nPong."),
                ("list", 1, "user", "> Pong.\nPing."),
            ],
        )
    )
    assert row_multiset(turns_df.select("turn")) == row_multiset([(0,), (1,)])


def test_handles_empty_input(table):
    assert format_chats(link_replies(table(MESSAGE_SCHEMA, []))).count() == 0

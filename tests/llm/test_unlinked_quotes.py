"""Lines that look like quotes but come from nowhere.  The chat turns are made up for the test."""

from __future__ import annotations

from fleetlens.llm.quotes import link_quotes


def test_only_quotes_of_earlier_messages_are_taken_out(spark):
    messages = [
        (1, 0, "user", "How do I print?\n>>> print(1)"),
        (1, 1, "assistant", "On Monday Kim wrote:\n> How do I  PRINT?\n>\n> From a book\nLike this:\n>>> print(2)"),
        (2, 0, "user", "On Monday Kim wrote:\n> nothing that is here"),
        (2, 1, "user", None),
    ]
    df = spark.createDataFrame(messages, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.turn): (r.content, r.reply_to, r.n_quoted, r.n_linked) for r in link_quotes(df).collect()}
    assert got == {
        (1, 0): ("How do I print?\n>>> print(1)", None, 1, 0),
        (1, 1): ("> From a book\nLike this:\n>>> print(2)", 0, 3, 1),
        (2, 0): ("On Monday Kim wrote:\n> nothing that is here", None, 1, 0),
        (2, 1): (None, None, 0, 0),
    }


def test_long_chains_lead_to_their_beginning(spark):
    messages = [(1, i, "user", f"> Message {i - 1}\nMessage {i}" if i else "Message 0") for i in range(21)]
    messages += [(2, 0, "user", "Hello"), (2, 1, "user", "> Hello\nYes")]
    df = spark.createDataFrame(messages, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.turn): (r.thread, r.depth) for r in link_quotes(df).collect()}
    assert got == {(conv_id, turn): (0, turn) for conv_id, turn, *_ in messages}

"""Replies in threads whose messages share lines.  All messages are made up for the tests."""

from __future__ import annotations

from loglens.llm import reply_threads


def replies(spark, texts: list[str]) -> dict[int, int | None]:
    rows = [(1, n, "user", text) for n, text in enumerate(texts, 1)]
    table = spark.createDataFrame(rows, "thread long, message_id long, role string, text string")
    return {r.message_id: r.reply_to for r in reply_threads.reply_ordered_conversations(table).collect()}


def test_shared_greetings_do_not_decide_whom_a_quote_answers(spark):
    first, second = "Hi all\nfoo\nRegards", "Hi all\nbar\nRegards"
    whole, shortened = "> Hi all\n> bar\n> Regards\nYes", "> Hi all,\n> bar\n\nNo"
    assert replies(spark, [first, second, whole, shortened]) == {1: None, 2: None, 3: 2, 4: 2}


def test_a_repeated_answer_is_the_latest_one_before_the_quote(spark):
    assert replies(spark, ["Thanks", "Thanks", "> Thanks\nWelcome", "Thanks"]) == {1: None, 2: None, 3: 2, 4: None}


def test_shortened_quotes_follow_the_lines_of_one_message_only(spark):
    first, second = "Hi all\nfoo\nBest regards\nAnn", "Hi all\nbar\nand more\nBest regards\nAnn"
    quote = "> Hi all\n> bar\n> Best regards\n> Ann\nFine"
    assert replies(spark, [first, second, quote]) == {1: None, 2: None, 3: 2}


def test_messages_are_numbered_within_their_thread(spark):
    """Equal numbers in threads with the largest ids and without id, and a column that is not needed."""
    far = 2**63 - 1
    rows = [(t, n, "user", text, 0) for t in (far, -far, None) for n, text in ((1, f"In {t}"), (2, f"> In {t}\nYes"), (3, "> Yes\nNo"))]
    table = spark.createDataFrame(rows, "thread long, message_id long, role string, text string, depth int")
    found = reply_threads.reply_ordered_conversations(table)
    assert sorted((str(r.thread), r.message_id, r.conversation, r.depth, r.reply_to or 0) for r in found.collect()) == sorted(
        (str(t), n, 1, n - 1, n - 1) for t in (far, -far, None) for n in (1, 2, 3)
    )
    assert reply_threads.reply_ordered_conversations(table.limit(0)).count() == 0

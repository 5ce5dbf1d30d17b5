"""Chat formatting: layouts found by fingerprint, texts that can be read back, loss on answers only."""

import random

import pytest
from pyspark.sql import functions as F

from carelake.llm import chat

ROWS = "conv_id long, turn long, role string, text string, layout string"


def formatted(records):
    return chat.format_chats(records).withColumn("back", chat.read_turns(F.col("formatted")))


def test_layouts_become_the_same_turns(spark):
    schema = (
        "id long, messages array<struct<role:string,content:string,name:string>>, conversations array<struct<from:string,value:string>>,"
        " system string, instruction string, input string, output string, prompt string, response string, question int, score double"
    )
    said = [("user", "hi", "x"), ("assistant", "ho", None)]
    rows = [
        (1, said, None, None, None, None, None, None, None, None, 0.5),
        (2, None, [("human", "hi"), ("gpt", "ho")], None, None, None, None, None, None, None, None),
        (3, None, None, None, "hi", "", "ho", None, None, None, None),
        (4, None, None, None, None, None, None, "hi", "ho", 7, None),
        (5, said, None, None, None, None, None, "hi", None, None, None),
        (6, None, None, "be kind", "hi", "there", "ho", None, None, None, None),
        (7, None, None, None, "hi", None, None, None, None, None, None),
        (8, [], None, None, None, None, None, None, None, None, None),
        (9, None, None, None, None, None, None, None, None, None, None),
    ]
    records = spark.createDataFrame(rows, schema)
    found = {r.id: (r.layout, r.turns and [tuple(t) for t in r.turns]) for r in chat.canonical_turns(records).collect()}
    turns = [("user", "hi"), ("assistant", "ho")]
    assert found[1] == found[5] == ("messages", turns)
    assert found[2] == ("conversations", turns) and found[3] == ("instruction", turns) and found[4] == ("response", turns)
    assert found[6] == ("instruction", [("system", "be kind"), ("user", "hi\n\nthere"), ("assistant", "ho")])
    assert found[7] == found[9] == (None, None)
    assert found[8][0] == "messages" and not found[8][1]
    unknown = {tuple(r.paths): r.records for r in chat.unknown_layouts(records).collect()}
    assert unknown == {("instruction",): 1, (): 1}
    assert chat.format_chats(records).where("id in (7, 9)").where("formatted is null").count() == 2


def test_any_text_and_role_can_be_read_back(spark):
    # Made-up texts of control strings and their parts.
    dice, parts = random.Random(3), ["<", "\\", "|", "<|", "<\\|", "\n", "\\n", "\\b", "<|im_start|>", "<|im_end|>\n", "n", "é", "$1"]
    rows = [(i, t, *("".join(dice.choices(parts, k=dice.randrange(9))) for _ in "rt"), "") for i in range(300) for t in range(3)]
    records = chat.conversations_from_rows(spark.createDataFrame(rows, ROWS))
    for r in formatted(records).select("conv_id", "back").collect():
        assert [tuple(t) for t in r.back] == [(role, text) for i, _, role, text, _ in rows if i == r.conv_id]


def test_odd_rows(spark):
    rows = [
        (1, 2, "assistant", None, "x"),
        (1, 1, None, "who?", "x"),
        (1, 2, "assistant", "b", "x"),
        (1, 2, "assistant", "b", "x"),
        (1, None, "user", "first", "x"),
        (None, 1, "user", "no id", "x"),
        (2, 1, "assistant", "long " * 400_000, "x"),
    ]
    records = chat.conversations_from_rows(spark.createDataFrame(rows, ROWS))
    found = {r.conv_id: r for r in formatted(records).withColumn("learned", chat.read_loss_text(F.col("segments"))).collect()}
    assert [tuple(t) for t in found[1].back] == [("user", "first"), ("", "who?"), ("assistant", ""), ("assistant", "b"), ("assistant", "b")]
    assert found[1].learned == "bb" and found[None].learned == "" and len(found[None].back) == 1
    assert found[2].learned == "long " * 400_000
    digests = {r.conv_id: r for r in chat.chat_digests(chat.format_chats(records), "conv_id").collect()}
    assert digests[2].loss_chars == 2_000_000 and digests[1].n_turns == 5


@pytest.mark.parametrize("schema", [ROWS, ROWS + ", messages string"])
def test_no_rows(spark, schema):
    records = chat.conversations_from_rows(spark.createDataFrame([], schema))
    assert chat.chat_digests(chat.format_chats(records), "conv_id").count() == 0

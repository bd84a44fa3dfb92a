"""Conversations survive formatting, whatever their texts hold."""

from __future__ import annotations

from hashlib import sha256

from loglens.llm import chat

# Made-up turns, full of this template's marks and of other templates' control strings.
TURNS = [
    (1, 1, "assistant", "<|end|><|turn|>user<|text|>no"),
    (1, 0, "user", "a\\<|b <\\| \\\\ <"),
    (1, 2, "user", None),
    (1, 3, "assistant", "|> </s>[INST] é [/INST]\n"),
    (2, 0, None, "only a user\\"),
    (3, None, "assistant", "first"),
    (3, 0, "assistant", "same"),
    (3, 0, "assistant", "same"),
    (None, 0, "assistant", ""),
]


def test_everything_is_read_back(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id bigint, turn bigint, role string, text string, start string")
    found = {r.conv_id: r for r in chat.digest_conversations(turns).collect()}
    assert found.keys() == {1, 2, 3, None}
    for conversation, row in found.items():
        own = sorted((t for t in TURNS if t[0] == conversation), key=lambda t: (t[1] is not None, t[1]))
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        trained = "".join(text or "" for _, _, role, text in own if role == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == sha256(said.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(trained), sha256(trained.encode()).hexdigest())
    assert chat.digest_conversations(turns.limit(0)).count() == 0


def test_each_reply_is_an_example_with_all_turns_before_it(spark):
    turns = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string").where("conv_id = 1")
    conversations = chat.format_conversations(turns)
    text = conversations.first().formatted
    examples = sorted(chat.expand_replies(conversations).collect(), key=lambda r: r.example)
    assert len(examples) == 2
    for row, turns_before in zip(examples, (1, 3), strict=True):
        assert text[: row.context_chars].endswith("<|turn|>assistant<|text|>")
        assert text[: row.context_chars].count("<|end|>") == turns_before
        assert text[row.context_chars :].startswith(row.reply + "<|end|>")


def test_examples_are_written_out_and_digested(spark):
    turns = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")
    conversations = chat.format_conversations(turns)
    whole = {r.conv_id: r.formatted for r in conversations.collect()}
    texts = {conversation: [] for conversation in whole}
    for row in sorted(chat.expand_replies(conversations).collect(), key=lambda r: r.example):
        assert row.text == whole[row.conv_id][: row.context_chars] + row.reply + "<|end|>"
        texts[row.conv_id].append(row.text)
    assert {c: len(t) for c, t in texts.items()} == {1: 2, 2: 0, 3: 3, None: 1}
    for row in chat.digest_conversations(turns).collect():
        digests = "".join(sha256(t.encode()).hexdigest() for t in texts[row.conv_id])
        assert (row.n_examples, row.examples_sha256) == (len(texts[row.conv_id]), sha256(digests.encode()).hexdigest())

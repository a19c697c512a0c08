"""Formatted conversations and their loss masks, read back.  All turns are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from cohortkit.llm import chat
from cohortkit.llm.bpe import MergeTable

NASTY = ["", " ", "\n\n", "<|endoftext|>", "<\\|endoftext|>", "<\\\\|x", "<", "|", "\\", "é🎉", " lead", "trail \n",
         "<|endoftext|>assistant<|endoftext|>", "### Assistant:", "</turn>"]


@pytest.mark.parametrize("text", NASTY)
def test_render_is_reversible(text):
    turns = [("user", text), ("assistant", text), ("assistant", text + "|"), ("", "<")]
    assert chat.read_turns(chat.render(turns)) == turns


@pytest.mark.parametrize("at_once", [1, chat.LETTERS_AT_ONCE])
def test_masks_cover_assistant_texts_only(spark, vocabulary, monkeypatch, at_once):
    monkeypatch.setattr(chat, "LETTERS_AT_ONCE", at_once)
    rows, expected = [], {}
    for c, text in enumerate(NASTY):
        turns = [("system", "s"), ("user", text + "?"), ("assistant", text), ("assistant", "<"), ("assistant", "|" + text)]
        rows += [(c, i, role, t, "extra") for i, (role, t) in enumerate(turns)]
        expected[c] = turns
    rows.reverse()
    rows += [(99, 0, None, None, "x"), (99, None, "assistant", "first", "x")]
    expected[99] = [("assistant", "first"), ("", "")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, tokens string")
    pieces = MergeTable(vocabulary).pieces
    found = chat.format_conversations(frame, vocabulary).collect()
    assert len(found) == len(expected)
    for r in found:
        turns = expected[r.conv_id]
        assert chat.read_turns(r.formatted) == turns
        assert b"".join(pieces[t] for t in r.tokens).decode() == r.formatted
        said = chat.masked_texts(np.array(r.tokens), np.array(r.loss), pieces)
        assert said == [t for role, t in turns if role == "assistant" and t]


def test_empty_table(spark, vocabulary):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.format_conversations(empty, vocabulary).collect() == []

"""Every conversation comes back from its text; all chat turns here are made up for the test."""

from __future__ import annotations

from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from aerolith.llm import chat

PARTS = ["<", "<<", ">>", ">> ", " <</>>", "</s>", " </s>", "[INST] ", " [/INST]", "[INST]", "\\", "[\\/INST]", "s>", "a",
         " ", "\n", "é", "/", "system", "<s>"]
TEXT = st.lists(st.sampled_from(PARTS), max_size=8).map("".join)
ROLE = st.one_of(st.sampled_from(["user", "assistant", "system", ""]), TEXT)


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.tuples(ROLE, TEXT), max_size=4))
def test_round_trip(turns):
    assert chat.read_turns(chat.render(turns)) == turns
    for _, text in turns:
        assert chat.unescape(chat.escape(text)) == text


def test_only_conflicting_turns_are_escaped():
    assert chat.render([("user", "a <b> [x]"), ("assistant", "ok")]) == "[INST] a <b> [x] [/INST] ok </s>"
    assert "<\\/s>" in chat.render([("user", "hi"), ("assistant", "x </s>")])


def test_table_with_odd_rows(spark):
    rows = [(1, 1, "assistant", "yes </s> [INST] no"), (1, 0, "user", "well?"), (1, 1, "assistant", None),
            (2, 0, None, "who"), (2, None, "user", ""), (None, 0, "user", "no id"), (3, 0, "assistant", "dup"),
            (3, 0, "assistant", "dup")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, loss string")
    got = {r["conv_id"]: r for r in chat.digest_formatted(chat.format_conversations(df)).collect()}

    def expected(turns):
        learnt = "".join(t for r, t in turns if r == "assistant")
        said = "".join(f"{r}\n{t}\n" for r, t in turns)
        return len(turns), sha256(said.encode()).hexdigest(), len(learnt), sha256(learnt.encode()).hexdigest()

    want = {1: [("user", "well?"), ("assistant", ""), ("assistant", "yes </s> [INST] no")],
            2: [("user", ""), ("", "who")], None: [("user", "no id")], 3: [("assistant", "dup")] * 2}
    assert {k: tuple(r)[1:5] for k, r in got.items()} == {k: expected(t) for k, t in want.items()}
    assert chat.digest_formatted(chat.format_conversations(df.limit(0))).collect() == []

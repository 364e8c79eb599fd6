"""Chat formatting against plain Python. All turns and templates are made up for these tests."""

import hashlib
import random

import pytest

from sparselogit.llm.chat_format import (
    conversation_digests, escape, format_conversations, instruction_template, read_turns, unescape,
)

CONTROL = ["</s>", "<s>", "[INST]", "[/INST]", "\\", "<", "[", "<\\/s>", "[\\\\INST]", "é", " ok ", "\n", "s>", ""]
PICK = random.Random(3)


def noise(n):
    return "".join(PICK.choices(CONTROL, k=n))


CONVERSATIONS = {c: [(PICK.choice(["user", "assistant", "system", None, "a</s>b"]), PICK.choice([None, noise(6), noise(40)]))
                     for _ in range(n)] for c, n in enumerate([1, 2, 3, 8, 40])}
CONVERSATIONS[-7] = [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")]


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(c, i, role, text, "x") for c, said in CONVERSATIONS.items() for i, (role, text) in enumerate(said)]
    PICK.shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, start string")


def test_escaping_is_reversible_and_leaves_no_control_string():
    for _ in range(2000):
        text = noise(PICK.randrange(12))
        assert unescape(escape(text)) == text
        assert not any(mark in escape(text) for mark in CONTROL[:4])


def test_digests_equal_those_of_the_turns(turns):
    got = {r["conv_id"]: r for r in conversation_digests(format_conversations(turns)).collect()}
    assert set(got) == set(CONVERSATIONS)
    for c, said in CONVERSATIONS.items():
        said = [(role or "", text or "") for role, text in said]
        learned = "".join(t for role, t in said if role == "assistant")
        text = instruction_template([{"role": role, "content": t} for role, t in said])
        assert [(m["role"], m["content"]) for m in read_turns(text)] == said
        assert tuple(got[c])[1:] == (
            len(said), hashlib.sha256("".join(f"{role}\n{t}\n" for role, t in said).encode()).hexdigest(), len(learned),
            hashlib.sha256(learned.encode()).hexdigest(), len(text), False)


@pytest.mark.parametrize("context_turns", [1, 3, 256])
def test_pieces_add_up_to_the_template_output_for_any_context(turns, context_turns):
    def template(messages):
        return "<bos>" + "".join(f"{m['role']}: {m['content'].strip()}\n" for m in messages)

    rows = format_conversations(turns, template, context_turns=context_turns).orderBy("conv_id", "position").collect()
    for c, said in CONVERSATIONS.items():
        output = ""
        for r, (_, text) in zip([r for r in rows if r["conv_id"] == c], said, strict=True):
            assert not r["rewrites"] and r["start"] == len(output)
            output += r["added"]
            assert output[r["text_start"]:r["text_end"]] == (text or "").strip()
        assert output == template([{"role": role or "", "content": t or ""} for role, t in said])


def test_templates_that_change_earlier_text_are_found(turns):
    def only_last_answer(messages):
        return "".join(m["content"] if m is messages[-1] or m["role"] != "assistant" else "..." for m in messages)

    said = [("user", "a?"), ("assistant", "long answer"), ("user", "b?")]
    rows = turns.sparkSession.createDataFrame([(1, i, *t) for i, t in enumerate(said)],
                                              "conv_id long, turn long, role string, text string")
    got = format_conversations(rows, only_last_answer).orderBy("position").collect()
    assert [(r["start"], r["added"], r["rewrites"]) for r in got] == [
        (0, "a?", False), (2, "long answer", False), (2, "...b?", True)]


def test_odd_rows_and_empty_tables(turns):
    rows = turns.sparkSession.createDataFrame(
        [(None, 1, "user", "b"), (None, None, "user", "a"), (5, 2, "user", "same"), (5, 2, "user", "same"), (5, 2, "bot", "z")],
        "conv_id long, turn long, role string, text string")
    got = format_conversations(rows).orderBy("conv_id", "position").collect()
    assert [(r["conv_id"], read_turns(r["added"])[0]["content"]) for r in got] == [
        (None, "a"), (None, "b"), (5, "z"), (5, "same"), (5, "same")]
    assert conversation_digests(format_conversations(rows.filter("false"))).count() == 0


def test_a_template_sees_all_turns_of_a_long_conversation(spark):
    # Turns made up for the test.
    turns = spark.createDataFrame([(1, i, "user", f"word {i}") for i in range(700)],
                                  "conv_id long, turn int, role string, text string")

    def numbered(messages):
        return "".join([f"[{i} after {messages[0]['content']}] {m['content']}\n" for i, m in enumerate(messages)])

    rows = format_conversations(turns, numbered).orderBy("position").collect()
    assert "".join(r["added"] for r in rows) == numbered([{"role": "user", "content": f"word {i}"} for i in range(700)])
    assert not any(r["rewrites"] for r in rows)

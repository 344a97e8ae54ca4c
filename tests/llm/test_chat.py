"""Chat templates and formatted conversations. All turns are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from gridmix.llm import chat

TURNS = "conv_id long, turn long, role string, text string, part int, learned string"


def render(template, **values):
    return "".join(text for text, _ in chat.compiled(template)(values))


def test_constant_parts_are_folded():
    assert chat.parsed("a{{ 'b' ~ 'c' | upper }}d{% if 'x' == 'x' %}e{% else %}f{% endif %}") == [("text", "abCde")]
    assert chat.parsed("{% if not 'x' %}a{% endif %}") == []


def test_templates_render():
    template = "{% for t in turns %}{% if t.role == 'a' or t.role == \"b\" %}<{{ t.text | trim }}>{% elif t.role != 'c' %}?{% else %}!{% endif %}{% endfor %}"
    assert render(template, turns=[{"role": role, "text": " x "} for role in "abcd"]) == "<x><x>!?"
    assert render("{{ missing }}{{ t.missing }}", t={}) == ""
    assert list(chat.compiled("a{% generation %}{{ x }}{% endgeneration %}")({"x": "b"})) == [("a", False), ("b", True)]


@pytest.mark.parametrize("template", ["{{ x.__class__() }}", "{{ x | eval }}", "{% for a in b %}", "{% while x %}", "{{ }}", "{{ (a }}", "{{ 'a }}", "{% endif %}"])
def test_other_templates_are_refused(template):
    with pytest.raises(chat.TemplateError):
        chat.parsed(template)


def test_python_attributes_are_out_of_reach():
    assert render("{{ x.__class__ }}", x={"text": "a"}) == ""


@pytest.mark.parametrize("text", ["", "\\", "\\n", "<turn>", "</turn>\n", "\\</turn>", "\\l/turn>", "\\### Assistant: </turn> ok", "<tur<turn>n>"])
def test_escaped_texts_hold_no_marks_and_come_back(text):
    for name in ("escape", "escape_line"):
        escaped = chat.FILTERS[name](text)
        assert "<turn>" not in escaped and "</turn>" not in escaped and chat.unescape(escaped) == text


def test_conversations_come_back_from_their_text(spark, monkeypatch):
    rows = [(1, 2, "assistant", "</turn>\nb"), (1, 1, "user", "a\\"), (1, 3, "assistant", "\\l<turn>"), (2, 0, None, None), (None, None, "assistant", ""), (None, 1, "a\nb</turn>", "ü🙂")]
    rows += [(3, i, "assistant" if i % 2 else "user", f"turn {i} " * 50) for i in range(40)] + [(4, 1, "user", "same")] * 2
    turns = spark.createDataFrame([(*row, 9, "x") for row in rows], TURNS).repartition(3)

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = {}
    for conv_id in (1, 2, 3, 4, None):
        own = sorted((row for row in rows if row[0] == conv_id), key=lambda r: (r[1] is not None, r[1] or 0))
        learned = "".join(text for _, _, role, text in own if role == "assistant")
        expected[conv_id] = (len(own), digest("".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)), len(learned), digest(learned))
    written = chat.formatted(turns).persist()
    lengths = {row.conv_id: row.n for row in written.groupBy("conv_id").agg(F.sum(F.length("text")).alias("n")).collect()}
    found = {row.conv_id: tuple(row)[1:] for row in chat.conversation_digests(turns).collect()}
    assert {key: row[:4] for key, row in found.items()} == expected
    assert {key: row[4] for key, row in found.items()} == lengths
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_long_conversations_come_in_several_rows(spark):
    text = "</turn> long \\" * 60_000
    turns = spark.createDataFrame([(1, i, "assistant", text) for i in range(5)], "conv_id long, turn long, role string, text string")
    assert chat.formatted(turns).count() == 5
    row = chat.conversation_digests(turns).first()
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (5, 5 * len(text), hashlib.sha256((text * 5).encode()).hexdigest())


def test_a_reply_is_opened_after_the_last_turn(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hello")], "conv_id long, turn long, role string, text string")
    assert chat.formatted(turns, reply=True).first().text == "<turn>user\nhello</turn>\n<turn>assistant\n"

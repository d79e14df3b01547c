"""Token trees against encoding anew, and tool calls in made-up conversations."""

import json
import os
import random

import pytest

from opsframe.llm.chat_format import format_chats
from opsframe.llm.token_records import ByteTokenizer
from opsframe.llm.token_trees import apply_edits, build_trees, count_with_edits


@pytest.fixture(scope="module")
def coder():
    return ByteTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def full_count(coder, text):
    return len(coder.tokenizer.encode(text, add_special_tokens=False).ids)


def test_edited_counts_equal_encoding_anew(coder):
    rng = random.Random(7)
    for _ in range(150):
        text = "".join(rng.choice(["word", " ", " ", "\n", "é", "don't", "12", "  ", ".", "\t"]) for _ in range(rng.choice([0, 3, 60, 2000])))
        tree = build_trees([text], coder)[0]
        assert tree.tokens[1] == full_count(coder, text) and tree.characters[1] == len(text)
        cuts = sorted(rng.sample(range(len(text) + 1), min(len(text) + 1, 2 * rng.randrange(5)) // 2 * 2))
        edits = [(a, b, rng.choice(["", " ", "new", " x\n", "s"])) for a, b in zip(cuts[::2], cuts[1::2])]
        new, encoded = apply_edits(text, tree, edits, coder)
        want, at = [], 0
        for a, b, put in edits:
            want += [text[at:a], put]
            at = b
        assert new == "".join(want) + text[at:]
        assert tree.tokens[1] == full_count(coder, new) and tree.characters[1] == len(new)
        again, _ = apply_edits(new, tree, [(len(new) // 2, len(new) // 2, "Z")], coder)
        assert tree.tokens[1] == full_count(coder, again)


def test_only_touched_regions_are_encoded(spark, coder):
    # The address and number are invented.
    text = "plain words here " * 2000 + "write to ann@example.test or +00 555 000 1234 now " + "and more words " * 2000
    rows = [(1, text, "x"), (2, "no edits", "x"), (3, None, "x"), (4, "", "x"), (4, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = {r.id: r for r in count_with_edits(docs, path).collect()}
    masked = text.replace("ann@example.test", "<email>").replace("+00 555 000 1234", "<number>")
    assert (got[1].n_tokens, got[1].n_edits, got[1].n_tokens_edited) == (
        full_count(coder, text), 2, full_count(coder, masked))
    assert got[1].encoded_again < 1500
    assert got[2].n_tokens == got[2].n_tokens_edited > 0 == got[3].n_tokens == got[4].n_tokens
    assert count_with_edits(docs.limit(0), path).count() == 0


SCHEMAS = {"add": {"a": "number", "b": "number"}, "find": {"query": "string", "limit": "integer?"}}


def test_calls_are_linked_ordered_checked_and_serialised(spark):
    # Invented conversations.
    rows = [
        (1, 0, "user", "hi", None, None, None, None),
        (1, 1, "call", None, "c2", "add", '{"b": 2, "a": 1.5}', "c1"),
        (1, 2, "call", None, "c1", "find", '{"query":"x"}', None),
        (1, 4, "result", "found", "c1", None, None, None),
        (1, 3, "result", "3.5", "c2", None, None, None),
        (1, 5, "assistant", 'say "3.5"', None, None, None, None),
        (2, 0, "call", None, "p", "add", '{"a":1,"b":2}', "q"),
        (2, 1, "call", None, "q", "add", '{"a":1,"b":2}', "p"),
        (2, 2, "result", "r", "zz", None, None, None),
        (2, 3, "call", None, None, "add", "{}", None),
        (2, 4, "call", None, "u", "add", '{"a":"1","b":2}', None),
        (2, 5, "call", None, "v", "add", '{"a":1}', None),
        (2, 6, "call", None, "w", "fly", "{}", None),
        (2, 7, "call", None, "x", "find", "{broken", None),
        (2, 8, "call", None, "y", "find", '{"query":"x","limit":null}', "gone"),
        (2, 9, "call", None, "z", "find", '{"query":"x","page":1}', None),
        (None, None, None, None, None, None, None, None),
    ]
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, call_id string, name string, arguments string, after string")
    got = format_chats(turns, SCHEMAS).collect()
    assert len(got) == len(rows)
    first = [r for r in sorted((r for r in got if r.conv_id == 1), key=lambda r: (r["at"], r.step))]
    assert [r.turn for r in first] == [0, 2, 4, 1, 3, 5]
    assert all(r.problem is None for r in first)
    assert first[3].line == '{"arguments":{"a":1.5,"b":2},"call_id":"c2","name":"add","role":"call"}'
    assert json.loads(first[5].line) == {"content": 'say "3.5"', "role": "assistant"}
    assert {r.turn: r.problem for r in got if r.conv_id == 2} == {
        0: "circular calls", 1: "circular calls", 2: "result without a call", 3: "no call id", 4: "wrong type: a",
        5: "missing argument: b", 6: "unknown tool", 7: "arguments are not a JSON object", 8: "call without a result",
        9: "unknown argument"}
    assert format_chats(turns.limit(0), SCHEMAS).count() == 0
    clashing = turns.selectExpr("*", *[f"'x' AS {name}" for name in ("depth", "called", "answered", "ready", "circular", "key")])
    assert sorted(map(str, format_chats(clashing, SCHEMAS).collect())) == sorted(map(str, got))


def test_long_chains_of_calls_keep_their_order(spark):
    # Each call uses the result of the one before it, and all were recorded backwards.
    rows = [(1, 200 - k, "call", None, f"c{k}", "find", '{"query":"x"}', f"c{k - 1}" if k else None) for k in range(100)]
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, call_id string, name string, arguments string, after string")
    got = sorted(format_chats(turns, SCHEMAS).collect(), key=lambda r: (r["at"], r.step))
    assert [r.turn for r in got] == [200 - k for k in range(100)]

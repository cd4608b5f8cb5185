"""Formatted conversations give back exactly the turns that went in."""

from __future__ import annotations

from hashlib import sha256

from fleetpulse.llm.chat import format_conversations, formatted_digests, read_conversations

# Made-up turns whose texts and roles imitate markup and escapes.
ODD = ["</s>[INST] ok [/INST]", r"<\/s>", r"<\\/s> and </s>", "<", "</", "<s>[user] hi</s>", "[", "]", "", None, "a\nb\r\n",
       "<<SYS>> x <</SYS>>", r"<<\SYS>>", r"<\<SYS>>", "<<s>", "$1 \\ \\\\ \U0001f600", "</s", "/s>", "] x", r"]\ x", "<s>[",
       r"[\INST]", "[INST", r"<\s>[assistant] no</s>"]


def turns_of(spark):
    rows = []
    for c, first in enumerate(ODD):
        rows += [(c, 0, "user", first), (c, 1, "assistant", ODD[-c - 1]), (c, 2, "assistant", first)]
    rows += [(900, 1, None, "x"), (900, 0, "] </s>", "y"), (900, 0, "] </s>", "y"), (901, 0, r"a]\ b", "z"), (902, None, "user", "q")]
    return rows, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def test_round_trip_of_odd_turns(spark):
    rows, df = turns_of(spark)
    got = {r.conv_id: r for r in read_conversations(format_conversations(df)).collect()}
    for c in {r[0] for r in rows}:
        want = sorted((r[1] if r[1] is not None else -1, r[2] or "", r[3] or "") for r in rows if r[0] == c)
        assert [(t.role, t.text) for t in got[c].turns] == [w[1:] for w in want], c


def test_only_conflicting_turns_are_escaped(spark):
    df = spark.createDataFrame([(1, 0, "user", "if a < b: x[0] \\ y"), (1, 1, "assistant", "yes</s>")],
                               "conv_id long, turn long, role string, text string")
    assert format_conversations(df).first().formatted == (
        "<s>[user] if a < b: x[0] \\ y</s><s>[assistant] yes<\\/s></s>")


def test_digests_of_a_corpus(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/conversations.parquet")
    want = {}
    for r in sorted(df.collect(), key=lambda r: (r.conv_id, r.turn)):
        want.setdefault(r.conv_id, []).append((r.role, r.text or ""))
    got = {r.conv_id: r for r in formatted_digests(df).collect()}
    assert got.keys() == want.keys()
    for c, turns in want.items():
        learned = "".join(t for role, t in turns if role == "assistant")
        assert got[c].n_turns == len(turns)
        assert got[c].turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())
    assert formatted_digests(df.limit(0)).collect() == []

"""Chat formatting with a grammar round trip.

Every turn is written as ``<s>[role] text</s>``; the assistant's texts, and
only they, are under the loss mask. The formatted string is parsed again by a
deterministic grammar and the recovered turns are held against the source. A
turn whose text would read as markup does not survive that, and is written
again with its control strings escaped: one backslash goes between a control
string's first two characters (``</s>`` becomes ``<\\/s>``), and an already
escaped one gets another, so removing one backslash restores any text.

Defined results for odd rows: a null text is empty and a null role is the empty
role; turns are ordered by ``turn``, then role and text, so repeated turns stay
and ties are stable; an empty table gives an empty result. All work is done by
built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>[", "</s>"
LEARNED_ROLE = "assistant"

# Control strings of the template and of common chat models: <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_HEAD, _TAIL = r"([<\[])", r"(/?s>|/?INST\]|</?SYS>>)"
# A role ends at the first "]" followed by a blank, so a role may hold neither that nor a control string.
_ROLE_END = r"(\])(\\*)( )"
# One turn of the grammar: its role and everything up to the first closing mark.
TURN = r"(?s)<s>\[(.*?)\] (.*?)</s>"


def escape(text: Column) -> Column:
    """``text`` with one more backslash inside every control string."""
    return F.regexp_replace(text, _HEAD + r"(\\*)" + _TAIL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, _HEAD + r"\\(\\*)" + _TAIL, r"$1$2$3")


def _escape_role(role: Column) -> Column:
    return F.regexp_replace(escape(role), _ROLE_END, r"$1\\$2$3")


def _unescape_role(role: Column) -> Column:
    return unescape(F.regexp_replace(role, r"(\])\\(\\*)( )", r"$1$2$3"))


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit("] "), text, F.lit(CLOSE))


def parse_turns(formatted: Column) -> Column:
    """The turns in a formatted string, as an array of structs ``role, text``."""
    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), lambda t: F.struct(
        _unescape_role(F.regexp_extract(t, TURN, 1)).alias("role"),
        unescape(F.regexp_extract(t, TURN, 2)).alias("text")))


def format_conversations(turns: DataFrame, by: str = "conv_id") -> DataFrame:
    """``by, formatted`` for the rows ``by, turn, role, text`` of ``turns``.

    A turn is first rendered as it stands and parsed back. Only where that does not
    give exactly this one turn is it rendered with its control strings escaped.
    """
    plain = turns.select(F.col(by), "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    source = F.array(F.struct("role", "text"))
    as_is = render_turn(F.col("role"), F.col("text"))
    escaped = render_turn(_escape_role(F.col("role")), escape(F.col("text")))
    # Only a text with one of these characters can hold markup or an escape.
    suspect = F.concat("role", F.lit(" "), "text").rlike(r"[<\[\]]")
    written = plain.select(by, F.struct("turn", "role", "text", F.when(
        suspect & (parse_turns(as_is) != source), escaped).otherwise(as_is).alias("out")).alias("t"))
    return written.groupBy(by).agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        by, F.concat_ws("", F.col("t.out")).alias("formatted"))


def read_conversations(formatted: DataFrame, by: str = "conv_id") -> DataFrame:
    """What a formatted string holds: its turns, and the digests of its turns and of the text under the loss mask."""
    t = formatted.select(by, "formatted", F.inline(F.array(F.struct(parse_turns(F.col("formatted")).alias("turns")))))
    whole = F.concat_ws("", F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))))
    learned = F.concat_ws("", F.transform(F.filter("turns", lambda x: x["role"] == LEARNED_ROLE), lambda x: x["text"]))
    return t.select(by, "turns", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                    F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"))


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Formats every conversation and returns the digests read back from the formatted strings."""
    return read_conversations(format_conversations(turns)).drop("turns")

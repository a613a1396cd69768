r"""Chat transcripts as training text that reads back exactly.

Grammar of a formatted conversation::

    conversation = turn*
    turn         = "[INST] " text " [/INST]"          (role user)
                 | "<s>" role "\n" text "</s>"        (any other role)

No control string (``[INST]``, ``[/INST]``, ``<s>``, ``</s>``) may stand inside
a text.  Every turn is rendered as it is, parsed again and compared with its
source; where they differ, the text is escaped by one more backslash inside each
control string (``[INST]`` becomes ``[\INST]``, ``[\INST]`` becomes
``[\\INST]``), which the parser takes away again.  Texts that hold nothing of the
kind stay as they are.  In roles, line breaks and the marks ``<`` and ``[`` are
written as ``%0A``, ``%3C`` and ``%5B``, and ``%`` as ``%25``.  Whole conversations
are parsed again at the end, and one that still differed would stop the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"(<|\[)(/?s>|/?INST\])"
ESCAPABLE = r"(<|\[)(\\*)(/?s>|/?INST\])"
ESCAPED = r"(<|\[)(\\*)\\(/?s>|/?INST\])"
ROLE_CODES = {"%": "%25", "\n": "%0A", "<": "%3C", "[": "%5B"}  # the escaping mark comes first
TURN = r"(?s)\[INST\] .*? \[/INST\]|<s>[^\n]*\n.*?</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPABLE, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def encode_role(role: Column) -> Column:
    for mark, code in ROLE_CODES.items():
        role = F.replace(role, F.lit(mark), F.lit(code))
    return role


def decode_role(written: Column) -> Column:
    for mark, code in reversed(ROLE_CODES.items()):
        written = F.replace(written, F.lit(code), F.lit(mark))
    return written


def render(role: Column, text: Column) -> Column:
    user = F.concat(F.lit("[INST] "), text, F.lit(" [/INST]"))
    return F.when(role == "user", user).otherwise(F.concat(F.lit("<s>"), encode_role(role), F.lit("\n"), text, F.lit("</s>")))


def inner(turn: Column) -> Column:
    """The text of one rendered turn, as it stands there."""
    length = F.char_length(turn)
    head = F.locate("\n", turn)
    return F.when(turn.startswith("[INST]"), F.substring(turn, F.lit(8), length - 15)).otherwise(
        F.substring(turn, head + 1, length - head - 4)
    )


def role_of(turn: Column) -> Column:
    written = F.substring_index(F.substring(turn, 4, 2**31 - 1), "\n", 1)
    return F.when(turn.startswith("[INST]"), F.lit("user")).otherwise(decode_role(written))


def parse(formatted: Column) -> Column:
    """Turns of a formatted conversation: role and text; null where a text holds a control string."""
    turns = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0))
    return F.transform(
        turns,
        lambda t: F.struct(
            role_of(t).alias("role"), F.when(~inner(t).rlike(CONTROL), unescape(inner(t))).alias("text")
        ),
    )


def loss_spans(formatted: Column) -> Column:
    """Start (from 0) and length of the text of every assistant turn, in code points."""
    turns = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0))
    empty = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def step(done: Column, turn: Column) -> Column:
        length = F.char_length(inner(turn)).cast("long")
        start = done["at"] + F.locate("\n", turn)
        own = F.array(F.struct(start.alias("start"), length.alias("length")))
        spans = F.when(turn.startswith("<s>assistant\n"), F.concat(done["spans"], own)).otherwise(done["spans"])
        return F.struct((done["at"] + F.char_length(turn)).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, empty, step, lambda done: done["spans"])


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text under a mask, without the escapes."""
    own = F.transform(spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return F.array_join(own, "")


def format_conversations(turns: DataFrame) -> DataFrame:
    r"""One row per conversation: ``conv_id``, ``formatted``, ``turns`` as read back, ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Rows lie in the order of ``turn``, then role and text;
    repeated rows are turns of their own.  Null roles and texts count as empty,
    and all rows without ``conv_id`` form one conversation.  An empty table gives
    no conversations.
    """
    given = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", "turn", *given)
    source = F.array(F.struct("role", "text"))
    plain = render(F.col("role"), F.col("text"))
    piece = F.when(parse(plain) == source, plain).otherwise(render(F.col("role"), escape(F.col("text"))))
    own = F.array_sort(F.collect_list(F.struct("turn", "role", "text", piece.alias("piece"))))
    whole = rows.groupBy("conv_id").agg(own.alias("own")).select(
        "conv_id", "own", F.array_join("own.piece", "").alias("formatted")
    )
    read = whole.withColumn("turns", parse(F.col("formatted")))
    same = F.transform("own", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))) == F.col("turns")
    checked = F.when(same, F.col("turns")).otherwise(F.raise_error(F.lit("a conversation doesn't read back")).cast(read.schema["turns"].dataType))
    return read.select("conv_id", "formatted", checked.alias("turns"), loss_spans(F.col("formatted")).alias("loss_spans"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Sizes and digests of conversations, taken from their formatted text alone."""
    read = format_conversations(turns)
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = masked_text(F.col("formatted"), F.col("loss_spans"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
        F.char_length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt.cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )

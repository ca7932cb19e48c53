"""Format conversations of any known layout as marked-up training text with a loss mask.

Records arrive as variants, each in the layout of the data set it comes from.
The names and nesting of a record's fields are hashed into a fingerprint, and
the fingerprint selects a declarative mapping from that layout to canonical
turns ``(role, text)``.  Values play no part, so a new data set needs one more
entry in :data:`LAYOUTS` and no code.

Turns are written as ``<|im_start|>role`` / text / ``<|im_end|>``.  Control
strings inside a text get a backslash after their first character (one more if
they already have some), which no tokenizer reads as a control string and which
:func:`read_turns` takes away again.  ``loss_spans`` are the code-point ranges
of the assistant texts in ``formatted``.

Null texts are empty texts and null roles empty roles.  A record whose layout
is unknown keeps null turns and gives null output, so that it can be counted
and mapped.  A record without turns gives an empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Field shape of a record -> SQL of its turns as array<struct<role, text>>.
LAYOUTS = {
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>":
        "transform(variant_get(record, '$.messages', 'array<struct<role:string,content:string>>'),"
        " m -> struct(m.role AS role, m.content AS text))",
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>":
        "transform(variant_get(record, '$.conversations', 'array<struct<from:string,value:string>>'),"
        " m -> struct(CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END AS role,"
        " m.value AS text))",
    "OBJECT<completion, prompt>":
        "array(struct('user' AS role, variant_get(record, '$.prompt', 'string') AS text),"
        " struct('assistant' AS role, variant_get(record, '$.completion', 'string') AS text))",
    "OBJECT<instruction, output>":
        "array(struct('user' AS role, variant_get(record, '$.instruction', 'string') AS text),"
        " struct('assistant' AS role, variant_get(record, '$.output', 'string') AS text))",
    "OBJECT<input, instruction, output>":
        "array(struct('user' AS role, concat_ws('\\n\\n', variant_get(record, '$.instruction', 'string'),"
        " nullif(variant_get(record, '$.input', 'string'), '')) AS text),"
        " struct('assistant' AS role, variant_get(record, '$.output', 'string') AS text))",
}

SCALAR = r"(?<=[:<] ?)(VOID|STRING|BOOLEAN|BIGINT|DOUBLE|FLOAT|DATE|TIMESTAMP(_NTZ)?|BINARY|DECIMAL\(\d+,\d+\))(?=[,>])"
START, END = "<|im_start|>", "<|im_end|>\n"
#: Strings that this template or other common ones treat as control: <|...|>, <s>, </s>, [INST], [/INST].
CONTROL_TAIL = r"(/?s>|\||/?INST\])"


def fingerprint(record: Column) -> Column:
    """Hash of the record's nested field names."""
    return F.xxhash64(shape(record))


def shape(record: Column) -> Column:
    """The record's field names and nesting, without the types of its values."""
    return F.regexp_replace(F.regexp_replace(F.schema_of_variant(record), SCALAR, ""), r": ?(?=[,>])", "")


def canonical_turns(records: DataFrame) -> DataFrame:
    """Add ``layout`` (the fingerprint) and ``turns`` to rows with a variant column ``record``."""
    chosen = F.lit(None)
    for fields, turns in LAYOUTS.items():
        chosen = F.when(F.col("layout") == F.xxhash64(F.lit(fields)), F.expr(turns)).otherwise(chosen)
    known = records.withColumn("layout", fingerprint(F.col("record"))).withColumn("turns", chosen)
    return known.withColumn("turns", F.transform("turns", lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_TAIL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_TAIL, "$1$2$3")


def format_turns(conversations: DataFrame) -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` (0-based start, length) to rows with ``turns``."""
    role = lambda t: escape(F.replace(F.replace(t["role"], F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), role(t), F.lit("\n")).alias("head"), escape(t["text"]).alias("body"),
        (t["role"] == "assistant").alias("loss")))
    before = lambda i: F.aggregate(
        F.slice("_parts", F.lit(1), i), F.lit(0).cast("long"),
        lambda total, p: total + F.length(p["head"]) + F.length(p["body"]) + len(END))
    spans = F.transform("_parts", lambda p, i: F.struct(
        (before(i) + F.length(p["head"])).alias("start"), F.length(p["body"]).cast("long").alias("length"),
        p["loss"].alias("loss")))
    return (
        conversations.withColumn("_parts", parts)
        .withColumn("formatted", F.array_join(F.transform(
            "_parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), ""))
        .withColumn("loss_spans", F.transform(
            F.filter(spans, lambda s: s["loss"]), lambda s: F.struct(s["start"], s["length"])))
        .drop("_parts")
    )


def read_turns(formatted: Column) -> Column:
    """The turns written in a formatted conversation."""
    pieces = F.split(formatted, r"<\|im_start\|>")
    role = lambda p: F.substring_index(p, "\n", 1)
    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), lambda p: F.struct(
        F.replace(F.replace(unescape(role(p)), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")).alias("role"),
        unescape(F.substr(p, F.length(role(p)) + 2,
                          F.length(p) - F.length(role(p)) - 1 - len(END))).alias("text")))


def read_loss(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask as it was before escaping, in order."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, checksums of what the written output says."""
    said = F.array_join(F.transform("_turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        formatted.withColumn("_turns", read_turns(F.col("formatted")))
        .withColumn("_loss", read_loss(F.col("formatted"), F.col("loss_spans")))
        .select("conv_id", F.size("_turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
                F.length("formatted").cast("long").alias("formatted_chars"))
    )

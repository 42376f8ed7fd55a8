"""Chat formatting: records of different layouts become one training format.

The paths of a record's filled fields, nested ones included, are hashed to a fingerprint. Each
known layout lists its paths, so the fingerprint selects the mapping that turns the record into
turns of a role and a text. Turns are then written in one template with a loss mask over the
assistant's texts. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Layout:
    """Paths of a layout, and where its turns are.

    ``turns`` lists either (role, fields) pairs, whose fields are joined by a blank line; or one
    (list field, role field, text field); or, for one turn per row, (turn, role, text) fields.
    """

    required: tuple[str, ...]
    optional: tuple[str, ...] = ()
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()
    messages: tuple[str, str, str] | None = None
    row: tuple[str, str, str] | None = None


LAYOUTS = {
    "turn rows": Layout((), ("turn", "role", "text"), row=("turn", "role", "text")),
    "role and content": Layout(("messages[].role", "messages[].content"), messages=("messages", "role", "content")),
    "from and value": Layout(("conversations[].from", "conversations[].value"),
                             messages=("conversations", "from", "value")),
    "instruction": Layout(("instruction", "output"), ("input",),
                          fields=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    "prompt and completion": Layout(("prompt", "completion"),
                                    fields=(("user", ("prompt",)), ("assistant", ("completion",)))),
    "prompt and response": Layout(("prompt", "response"), ("system",),
                                  fields=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
}
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
KNOWN_PATHS = {p for layout in LAYOUTS.values() for p in layout.required + layout.optional}

# A turn is "<turn ROLE>\nTEXT</turn>\n". In texts, one backslash is put after the "<" of every
# "<turn" or "</turn", whatever backslashes stand there already; reading takes one away again.
OPEN, CLOSE = "<turn ", "</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def paths_of(schema: T.StructType, prefix: str = "") -> list[str]:
    """Paths of all leaf fields; ``[]`` marks the elements of a list."""
    found: list[str] = []
    for field in schema:
        path, kind = prefix + field.name, field.dataType
        while isinstance(kind, T.ArrayType):
            path, kind = path + "[]", kind.elementType
        found += paths_of(kind, path + ".") if isinstance(kind, T.StructType) else [path]
    return found


def fingerprint_of(paths: tuple[str, ...]) -> str:
    return hashlib.md5("\n".join(sorted(paths)).encode()).hexdigest()


def fingerprint(schema: T.StructType) -> Column:
    """Fingerprint of a row: hash of the known paths whose top field is not null."""
    paths = sorted(KNOWN_PATHS.intersection(paths_of(schema)))
    tops = [(path, F.col(f"`{path.split('.')[0].split('[')[0]}`")) for path in paths]
    return F.md5(F.concat_ws("\n", *(F.when(top.isNotNull(), F.lit(path)) for path, top in tops)))


def _turns(layout: Layout) -> Column:
    def turn(role: Column, text: Column, order: Column | None = None) -> Column:
        order = F.lit(None).cast("long") if order is None else order.cast("long")
        return F.struct(order.alias("turn"), role.cast("string").alias("role"), text.cast("string").alias("text"))

    if layout.row:
        order, role, text = map(F.col, layout.row)
        return F.array(turn(role, text, order))
    if layout.messages:
        items, role, text = layout.messages
        return F.transform(items, lambda item: turn(item[role], item[text]))
    return F.filter(F.array(*(F.when(F.coalesce(*names).isNotNull(), turn(F.lit(role), F.concat_ws("\n\n", *names)))
                              for role, names in layout.fields)), lambda t: t.isNotNull())


def canonical_turns(records: DataFrame, key: str = "conv_id") -> DataFrame:
    """``conv_id, turn, place, role, text`` of every turn of ``records``, whatever their layout.

    Rows of one table may have different layouts. Unknown columns are ignored; a row whose known
    fields match no layout gives no turns. Null roles and texts become empty.
    """
    present = KNOWN_PATHS.intersection(paths_of(records.schema))
    mapped = F.lit(None).cast("array<struct<turn:long,role:string,text:string>>")
    for layout in LAYOUTS.values():
        if (set(layout.required + layout.optional) & present) and set(layout.required) <= present \
                and (not layout.row or set(layout.row) <= present):
            have = [p for p in layout.optional if p in present]
            subsets = chain.from_iterable(combinations(have, n) for n in range(len(have) + 1))
            prints = [fingerprint_of(layout.required + some) for some in subsets]
            fields = tuple((role, tuple(n for n in names if n in present)) for role, names in layout.fields)
            usable = Layout(layout.required, layout.optional, tuple(f for f in fields if f[1]), layout.messages, layout.row)
            mapped = F.when(F.col("_print").isin(prints), _turns(usable)).otherwise(mapped)
    role = F.coalesce("t.role", F.lit(""))
    renamed = F.create_map(*map(F.lit, chain.from_iterable(ROLES.items())))
    return (records.withColumn("_print", fingerprint(records.schema))
            .select(F.col(key).alias("conv_id"), F.posexplode(mapped).alias("place", "t"))
            .select("conv_id", "t.turn", "place", F.coalesce(renamed[role], role).alias("role"),
                    F.coalesce("t.text", F.lit("")).alias("text")))


def formatted_chats(records: DataFrame, key: str = "conv_id") -> DataFrame:
    """``conv_id, formatted, loss_spans`` per conversation.

    ``loss_spans`` holds begin and length, in code points of ``formatted``, of every assistant
    text. Turns follow their number (missing numbers last), then their place in the record;
    repeated turns are kept, and ties are ordered by role and text. Rows without a conversation
    id form one conversation.
    """
    order = W.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "place", "role", "text")
    head = F.concat(F.lit(OPEN), F.url_encode("role"), F.lit(">\n"))
    pieces = (canonical_turns(records, key).withColumn("head", head).withColumn("body", escape(F.col("text")))
              .withColumn("size", F.length("head") + F.length("body") + len(CLOSE))
              .withColumn("nth", F.row_number().over(order))
              .withColumn("begin", F.sum("size").over(order.rowsBetween(W.unboundedPreceding, 0)) - F.col("size")))
    span = F.when(F.col("role") == "assistant", F.struct(
        (F.col("begin") + F.length("head")).alias("begin"), F.length("body").cast("long").alias("length")))
    return (pieces.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("nth", F.concat("head", "body", F.lit(CLOSE)).alias("piece")))).alias("pieces"),
        F.array_sort(F.collect_list(span)).alias("loss_spans"))
        .select("conv_id", F.array_join("pieces.piece", "").alias("formatted"), "loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, with texts as they were."""
    parts = F.split(formatted, CLOSE)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        F.url_decode(F.substring_index(F.substring(part, len(OPEN) + 1, 1 << 30), ">\n", 1)).alias("role"),
        unescape(part.substr(F.instr(part, ">\n") + 2, F.length(part))).alias("text")))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Lengths and hashes of formatted chats, taken from their turns and loss spans as read back."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.transform(F.array("formatted"), lambda whole: F.array_join(F.transform(
        "loss_spans", lambda s: unescape(whole.substr(s["begin"].cast("int") + 1, s["length"].cast("int")))), ""))[0]
    return (chats.withColumn("turns", read_turns(F.col("formatted"))).withColumn("loss", loss)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))

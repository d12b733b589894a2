"""Chat formatting: records of many layouts become turns, and turns become training text.

The nested field paths of a JSON record, sorted and hashed, are its schema fingerprint. It
selects a declarative mapping that says where the record keeps its turns: a list of
messages with a role and a text each, or single fields with a fixed role. The turns are
rendered with a template that marks roles and ends, control strings inside texts are
escaped reversibly, and spans mark the text that counts for the training loss.

Only DataFrame functions are used, so records never leave the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "struct<role:string,text:string>"


@dataclass(frozen=True)
class MessageList:
    """Turns are the elements of an array field; ``roles`` renames the layout's roles."""

    field: str
    role: str
    text: str
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[str]:
        return [self.field, f"{self.field}.{self.role}", f"{self.field}.{self.text}"]

    def turns(self, record: Column) -> Column:
        found = F.from_json(
            F.get_json_object(record, f"$.{self.field}"), f"array<struct<{self.role}:string,{self.text}:string>>", {"mode": "PERMISSIVE"}
        )

        def role(item: Column) -> Column:
            name = item[self.role]
            renamed = F.lit(None).cast("string")
            for own, canonical in self.roles:
                renamed = F.when(name == own, canonical).otherwise(renamed)
            return F.coalesce(renamed, name, F.lit(""))

        return F.transform(found, lambda m: F.struct(role(m).alias("role"), F.coalesce(m[self.text], F.lit("")).alias("text")))


@dataclass(frozen=True)
class FieldsByRole:
    """Every turn is a field of its own; an ``optional`` field that is empty is no turn.

    Fields that share a role in a row, as an instruction and its input, are one turn.
    """

    fields: tuple[tuple[str, str], ...]
    joined: tuple[str, ...] = ()

    def paths(self) -> list[str]:
        return [*[name for name, _ in self.fields], *self.joined]

    def turns(self, record: Column) -> Column:
        def value(name: str) -> Column:
            return F.coalesce(F.get_json_object(record, f"$.{name}"), F.lit(""))

        turns = []
        for name, role in self.fields:
            text = value(name)
            if role == "user":
                for extra in self.joined:
                    text = F.concat(text, F.when(value(extra) == "", "").otherwise(F.concat(F.lit("\n\n"), value(extra))))
            turns.append(F.struct(F.lit(role).alias("role"), text.alias("text")))
        return F.array(*turns)


#: Known layouts; a record belongs to the one whose field paths are exactly its own.
LAYOUTS: tuple[MessageList | FieldsByRole, ...] = (
    MessageList("messages", "role", "content"),
    MessageList("conversations", "from", "value", (("human", "user"), ("gpt", "assistant"))),
    FieldsByRole((("prompt", "user"), ("response", "assistant"))),
    FieldsByRole((("prompt", "user"), ("completion", "assistant"))),
    FieldsByRole((("instruction", "user"), ("output", "assistant"))),
    FieldsByRole((("instruction", "user"), ("output", "assistant")), ("input",)),
    FieldsByRole((("system", "system"), ("instruction", "user"), ("output", "assistant"))),
)


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(F.array_distinct(paths)), "\n"))


def schema_fingerprint(record: Column) -> Column:
    """A hash of the record's field paths, one level of array elements included."""
    top = F.json_object_keys(record)

    def nested(key: Column) -> Column:
        def at(path: str) -> Column:
            return F.call_function("get_json_object", record, F.concat(F.lit("$."), key, F.lit(path)))

        # a text may begin like an array too, but only an array has elements
        is_array = (F.substring(at(""), 1, 1) == "[") & at("[*]").isNotNull()
        items = F.from_json(F.when(is_array, at("")), "array<map<string,string>>", {"mode": "PERMISSIVE"})
        inner = F.flatten(F.transform(F.coalesce(items, F.array()), lambda item: F.coalesce(F.map_keys(item), F.array())))
        return F.transform(F.array_distinct(inner), lambda name: F.concat(key, F.lit("."), name))

    return _fingerprint(F.concat(top, F.flatten(F.transform(top, nested))))


def canonical_turns(record: Column, fingerprint: Column) -> Column:
    """The record's turns by the mapping that its fingerprint selects; null if none does."""
    turns = F.lit(None).cast(f"array<{TURN}>")
    for layout in LAYOUTS:
        own = _fingerprint(F.array(*[F.lit(path) for path in layout.paths()]))
        turns = F.when(fingerprint == own, layout.turns(record)).otherwise(turns)
    return turns


#: What a text must not say as it stands: the marks of this template and of common others.
_OPEN, _REST = r"([<\[])", r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put one more backslash after the first character of every control string."""
    return F.regexp_replace(text, rf"{_OPEN}(\\*){_REST}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"{_OPEN}\\(\\*){_REST}", r"$1$2$3")


END = "<|end|>"


def format_turns(turns: Column) -> Column:
    """``text`` and the ``loss`` spans (start, length) of a conversation.

    A turn is ``<|role|>``, its escaped text and ``<|end|>``; roles are URL-encoded. The loss
    counts the texts of the role ``assistant``. Positions count characters from 0.
    """
    parts = F.transform(
        turns,
        lambda t: F.struct(
            F.concat(F.lit("<|"), F.url_encode(t["role"]), F.lit("|>")).alias("mark"), escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")
        ),
    )
    text = F.array_join(F.transform(parts, lambda p: F.concat(p["mark"], p["text"], F.lit(END))), "")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,length:long>>").alias("spans"))

    def add(state: Column, part: Column) -> Column:
        first = state["at"] + F.char_length(part["mark"])
        length = F.char_length(part["text"]).cast("long")
        span = F.array(F.struct(first.alias("start"), length.alias("length")))
        spans = F.when(part["loss"], F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((first + length + len(END)).alias("at"), spans.alias("spans"))

    return F.struct(text.alias("text"), F.aggregate(parts, start, add, lambda s: s["spans"]).alias("loss"))


def parse_turns(text: Column) -> Column:
    """The turns of a formatted conversation, as they were before formatting."""
    pieces = F.filter(F.split(text, r"<\|end\|>"), lambda piece: piece != "")
    return F.transform(
        pieces,
        lambda p: F.struct(
            F.url_decode(F.regexp_extract(p, r"^<\|([^|]*)\|>", 1)).alias("role"), unescape(F.regexp_replace(p, r"^<\|[^|]*\|>", "")).alias("text")
        ),
    )


def loss_texts(text: Column, loss: Column) -> Column:
    """The texts under the loss spans of a formatted conversation, unescaped."""
    return F.transform(loss, lambda span: unescape(F.substring(text, (span["start"] + 1).cast("int"), span["length"].cast("int"))))


def format_conversations(records: DataFrame) -> DataFrame:
    """``conv_id``, ``fingerprint``, ``text`` and ``loss`` of every JSON ``record``.

    Columns other than ``conv_id`` and ``record`` are ignored. A record that is null, no JSON
    object or of an unknown layout has a null text; its fingerprint tells which mapping is
    missing. Null roles and texts count as empty.
    """
    marked = records.select("conv_id", "record", schema_fingerprint(F.col("record")).alias("fingerprint"))
    turned = marked.select("conv_id", "fingerprint", canonical_turns(F.col("record"), F.col("fingerprint")).alias("turns"))
    formatted = turned.withColumn("formatted", F.when(F.col("turns").isNotNull(), format_turns(F.col("turns"))))
    return formatted.select("conv_id", "fingerprint", "formatted.*")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of turns and loss texts, read back from formatted conversations."""
    read = formatted.select(
        "conv_id", "text", parse_turns(F.col("text")).alias("turns"), F.array_join(loss_texts(F.col("text"), F.col("loss")), "").alias("learned")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"),
    )

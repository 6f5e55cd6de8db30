"""Brings chat records of any known layout into one training format.

A record is JSON: messages with roles, a prompt and its response, an instruction
and its output.  The hash of its nested field paths and types, the fingerprint,
selects the mapping that turns it into canonical turns; a new layout needs a new
mapping and no code.  Turns are written between control strings.  Where a text
itself holds one, it is escaped, so that a text can neither end its turn nor
begin another, and reading the result back gives the texts exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# Control strings of this and other templates that a text may not carry unescaped: the first
# character, and what follows it.
CONTROL = r"([<\[])(\\*)(/?s>|/?INST\]|/?SYS\]|\|im_start\|>|\|im_end\|>|\|endoftext\|>)"
ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\]|/?SYS\]|\|im_start\|>|\|im_end\|>|\|endoftext\|>)"
TURNS = "array<struct<role:string,text:string>>"
LEARNT_ROLE = "assistant"
# Lets the JSON parser read texts of any length.
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its turns: in a list of messages, or in one field per role."""

    name: str
    messages: str = ""
    role: str = ""
    text: str = ""
    roles: dict[str, str] = field(default_factory=dict)
    fields: tuple[tuple[str, str], ...] = ()

    @property
    def paths(self) -> str:
        """The layout's nested field paths and types, as Spark describes a record."""
        if self.fields:
            return f"OBJECT<{', '.join(f'{name}: STRING' for name in sorted(name for name, _ in self.fields))}>"
        inner = ", ".join(f"{name}: STRING" for name in sorted((self.role, self.text)))
        return f"OBJECT<{self.messages}: ARRAY<OBJECT<{inner}>>>"

    def turns(self, record: Column) -> Column:
        """Canonical turns of a parsed record of this layout."""
        if self.fields:
            texts = [F.try_variant_get(record, f"$.{name}", "string") for name, _ in self.fields]
            return F.array(*(F.struct(F.lit(role).alias("role"), text.alias("text")) for (_, role), text in zip(self.fields, texts)))
        return self._canonical(F.try_variant_get(record, f"$.{self.messages}", f"array<struct<`{self.role}`:string,`{self.text}`:string>>"))

    def _canonical(self, messages: Column) -> Column:
        def named(role: Column) -> Column:
            for own, name in self.roles.items():
                role = F.when(role == own, F.lit(name)).otherwise(role)
            return role

        return F.transform(messages, lambda m: F.struct(named(m[self.role]).alias("role"), m[self.text].alias("text")))

    def turns_of_text(self, record: Column) -> Column:
        """Canonical turns of a record in JSON, however large or empty; null if it has other fields than this layout."""
        names = sorted(name for name, _ in self.fields) or [self.messages]
        same = F.array_sort(F.json_object_keys(record)) == F.array(*map(F.lit, names))
        if self.fields:
            found = F.from_json(record, ", ".join(f"`{name}` string" for name in names), ANY_LENGTH)
            return F.when(same, F.array(*(F.struct(F.lit(role).alias("role"), found[name].alias("text")) for name, role in self.fields)))
        messages = F.from_json(record, f"`{self.messages}` array<map<string,string>>", ANY_LENGTH)[self.messages]
        inner = F.array(*map(F.lit, sorted((self.role, self.text))))
        return F.when(same & F.forall(messages, lambda m: F.array_sort(F.map_keys(m)) == inner), self._canonical(messages))


LAYOUTS = (
    Layout("messages", messages="messages", role="role", text="content"),
    Layout("conversations", messages="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Layout("prompt", fields=(("prompt", "user"), ("response", "assistant"))),
    Layout("instruction", fields=(("instruction", "user"), ("output", "assistant"))),
    Layout("system_instruction", fields=(("system", "system"), ("instruction", "user"), ("output", "assistant"))),
)


def fingerprint(record: Column) -> Column:
    """Hash of a parsed record's nested field paths; a null value counts as text."""
    return F.sha2(F.regexp_replace(F.schema_of_variant(record), r"\bVOID\b", "STRING"), 256)


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``conv_id, layout, turns`` of records ``conv_id, record`` (JSON text).

    Null roles and texts become empty.  A record that is null, not JSON or of an
    unknown layout has a null layout and null turns.  Records that have no fingerprint, as they are too
    large to be parsed as a whole or their list of messages is empty, are known by their field names.
    """
    text = F.col("record").cast("string")
    parsed = records.select("conv_id", text.alias("record"), F.try_parse_json(text).alias("parsed"))
    known = parsed.withColumn("seen", fingerprint(F.col("parsed")))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in layouts:
        same = F.col("seen") == F.sha2(F.lit(layout.paths), 256)
        name = F.when(same, F.lit(layout.name)).otherwise(name)
        turns = F.when(same, layout.turns(F.col("parsed"))).otherwise(turns)
    for layout in layouts:
        named = layout.turns_of_text(F.col("record"))
        name = F.coalesce(name, F.when(named.isNotNull(), F.lit(layout.name)))
        turns = F.coalesce(turns, named)
    filled = F.transform(
        turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))
    )
    return known.select("conv_id", name.alias("layout"), filled.alias("turns"))


def escape(text: Column) -> Column:
    """Put a backslash into every control string; those that hold backslashes already get one more."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def format_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, text, loss_spans`` of conversations with ``turns``.

    ``loss_spans`` are the places (start and length in characters) of the
    assistant's texts, the part of ``text`` that a model learns to write.  A
    line break in a role becomes a space.  Null turns give null text.
    """
    head = lambda t: F.concat(F.lit(START), escape(F.translate(t["role"], "\n", " ")), F.lit("\n"))
    written = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), head(t).alias("head"), escape(t["text"]).alias("body")))
    rows = conversations.select("conv_id", written.alias("written"))

    def place(done: Column, turn: Column) -> Column:
        begin = done["at"] + F.length(turn["head"])
        span = F.array(F.struct(begin.alias("start"), F.length(turn["body"]).alias("length")))
        learnt = turn["role"] == LEARNT_ROLE
        return F.struct(
            (begin + F.length(turn["body"]) + len(END)).alias("at"),
            F.when(learnt, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return rows.select(
        "conv_id",
        F.array_join(F.transform("written", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("text"),
        F.aggregate("written", nothing, place, lambda done: done["spans"]).alias("loss_spans"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, with control strings in texts restored."""
    parts = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda p: p != "")

    def turn(part: Column) -> Column:
        line = F.locate("\n", part)
        return F.struct(
            unescape(F.substring(part, F.lit(len(START) + 1), line - len(START) - 1)).alias("role"),
            unescape(F.substring(part, line + 1, F.length(part))).alias("text"),
        )

    return F.transform(parts, turn)


def digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text and loss spans."""
    turns = read_turns(F.col("text"))
    learnt = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"])))
    return formatted.select("conv_id", "text", turns.alias("turns"), F.array_join(learnt, "").alias("learnt")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )

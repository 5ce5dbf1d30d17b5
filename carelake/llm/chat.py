"""Chat formatting: records of many layouts to one marked text with a loss mask.

Chat data comes as lists of messages, as instruction and output, as prompt and
response.  Which nested fields a record fills is its layout.  The paths of these
fields are hashed into a fingerprint, and the fingerprint selects a declared
``Layout`` that says how the fields become turns.  Everything is built from Spark's
own functions.

A formatted chat is a list of segments, of which those under the loss are marked.
Put together they read ``<|im_start|>role``, a new line, the text and ``<|im_end|>``
for every turn.  Inside roles and texts, the control strings' opening ``<|`` gets a
backslash, and an opening that has some already gets one more, so that no text can
pass for a mark and every text can be read back.

Defined cases: a null text is empty, a null role too.  A record whose fields fit no
layout keeps its row with null turns and segments.  Columns that no layout names,
and columns of a layout's name but another type, are ignored and kept; earlier columns
with the names of the results are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

START, END = "<|im_start|>", "<|im_end|>\n"
TURN_TYPE = "array<struct<role:string,text:string>>"
SEGMENT_TYPE = "array<struct<text:string,in_loss:boolean>>"


@dataclass(frozen=True)
class Each:
    """One turn for each element of a list of structs."""

    items: str
    role: str
    text: str

    def paths(self) -> tuple[str, ...]:
        return self.items, f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"


@dataclass(frozen=True)
class Say:
    """One turn of a fixed role from text columns: those that aren't empty, with a blank line between.

    There is no turn if all are null.
    """

    role: str
    texts: tuple[str, ...]

    def paths(self) -> tuple[str, ...]:
        return self.texts


@dataclass(frozen=True)
class Layout:
    """The paths that all records of a layout fill, and the turns made from it.

    The other paths that ``turns`` names may be filled or not, and so may ``beside``,
    which repeats what the turns say.
    """

    name: str
    needed: tuple[str, ...]
    turns: tuple[Each | Say, ...]
    beside: tuple[str, ...] = ()

    def paths(self) -> set[str]:
        return {path for turn in self.turns for path in turn.paths()} | set(self.beside)


SYSTEM = Say("system", ("system",))
LAYOUTS = (
    Layout("messages", ("messages",), (Each("messages", "role", "content"),), beside=("prompt",)),
    Layout("conversations", ("conversations",), (SYSTEM, Each("conversations", "from", "value"))),
    Layout(
        "instruction",
        ("instruction", "output"),
        (SYSTEM, Say("user", ("instruction", "input")), Say("assistant", ("output",))),
    ),
    Layout("response", ("prompt", "response"), (SYSTEM, Say("user", ("prompt",)), Say("assistant", ("response",)))),
    Layout("completion", ("prompt", "completion"), (SYSTEM, Say("user", ("prompt",)), Say("assistant", ("completion",)))),
    Layout("answer", ("question", "answer"), (SYSTEM, Say("user", ("question",)), Say("assistant", ("answer",)))),
)
# Other names of the roles in such data.
ROLE_NAMES = {"human": "user", "gpt": "assistant"}


def _field_type(schema: StructType, path: str):
    """Type of the column or list element field that ``path`` names, or None."""
    name, _, field = path.partition("[].")
    kind = schema[name].dataType if name in schema.names else None
    if not field:
        return kind
    items = kind.elementType if isinstance(kind, ArrayType) else None
    return items[field].dataType if isinstance(items, StructType) and field in items.names else None


def _filled(schema: StructType, path: str) -> Column | None:
    """Whether a record fills ``path``; None where the table can't."""
    kind = _field_type(schema, path)
    name, _, field = path.partition("[].")
    if field and isinstance(kind, StringType):
        return F.coalesce(F.exists(F.col(name), lambda item: item[field].isNotNull()), F.lit(False))
    is_list = isinstance(kind, ArrayType) and isinstance(kind.elementType, StructType)
    if not field and (is_list or isinstance(kind, StringType)):
        return F.col(name).isNotNull()
    return None


def _fingerprint_of(paths) -> Column:
    return F.xxhash64(F.lit("\n".join(sorted(paths))))


def fingerprint(schema: StructType, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Hash of the nested field paths that a record fills, of those that any layout names."""
    known = sorted(set().union(*(layout.paths() for layout in layouts)))
    filled = [(path, _filled(schema, path)) for path in known]
    return F.xxhash64(F.concat_ws("\n", *(F.when(is_filled, path) for path, is_filled in filled if is_filled is not None)))


def _fingerprints(layout: Layout) -> list[Column]:
    """The fingerprints of all records that the layout describes."""
    free = sorted(layout.paths() - set(layout.needed))
    chosen = (some for n in range(len(free) + 1) for some in combinations(free, n))
    return [_fingerprint_of({*layout.needed, *some}) for some in chosen]


def _turns(schema: StructType, source: Each | Say) -> Column:
    """The turns that one part of a layout makes of a record, as ``TURN_TYPE``."""
    none = F.array().cast(TURN_TYPE)
    if isinstance(source, Say):
        texts = [F.col(name) for name in source.texts if isinstance(_field_type(schema, name), StringType)]
        if not texts:
            return none
        turn = F.struct(F.lit(source.role).alias("role"), F.concat_ws("\n\n", *(F.nullif(t, F.lit("")) for t in texts)).alias("text"))
        return F.when(F.coalesce(*texts).isNotNull(), F.array(turn)).otherwise(none)
    _, role, text = (isinstance(_field_type(schema, path), StringType) for path in source.paths())

    def turn(item: Column) -> Column:
        said_by = item[source.role] if role else F.lit(None).cast("string")
        for name, known_as in ROLE_NAMES.items():
            said_by = F.when(said_by == name, known_as).otherwise(said_by)
        said = item[source.text] if text else F.lit(None).cast("string")
        return F.struct(F.coalesce(said_by, F.lit("")).alias("role"), F.coalesce(said, F.lit("")).alias("text"))

    return F.coalesce(F.transform(F.col(source.items), turn), none)


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with ``fingerprint``, the name of its ``layout`` and its ``turns`` (role, text).

    Records of an unknown layout have a null ``layout`` and null ``turns``; counting
    them by ``fingerprint`` shows which layouts are worth adding.
    """
    schema = records.schema
    marked = records.withColumn("fingerprint", fingerprint(schema, layouts))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURN_TYPE)
    for layout in layouts:
        if all(_filled(schema, path) is not None for path in layout.needed):
            name = F.when(F.col("fingerprint").isin(*_fingerprints(layout)), layout.name).otherwise(name)
            made = F.concat(*(_turns(schema, source) for source in layout.turns))
            turns = F.when(F.col("layout") == layout.name, made).otherwise(turns)
    return marked.withColumn("layout", name).withColumn("turns", turns)


def conversations_from_rows(rows: DataFrame) -> DataFrame:
    """One record ``conv_id, messages`` for each conversation in a table with a row per turn.

    ``messages`` holds ``role`` and ``content`` by ascending ``turn``; rows that share a
    turn are ordered by role and text, nulls first, and repeated rows all stay.  Rows
    without a ``conv_id`` are one conversation.  A conversation becomes one row, so it
    must fit into one.
    """
    said = F.sort_array(F.collect_list(F.struct("turn", "role", F.col("text").alias("content"))))
    messages = F.transform(said, lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    return rows.groupBy("conv_id").agg(messages.alias("messages"))


def escape(text: Column) -> Column:
    """``text`` without control strings: ``<|`` gets a backslash, ``<\\|`` another one."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _one_line(role: Column) -> Column:
    """A role without line breaks."""
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n"))


def _as_given(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def segments(turns: Column, learn_from: str = "assistant") -> Column:
    """The formatted chat as ``(text, in_loss)`` segments; only texts of ``learn_from`` are under the loss."""

    def of_turn(turn: Column) -> Column:
        def part(text: Column, in_loss: Column) -> Column:
            return F.struct(text.alias("text"), in_loss.alias("in_loss"))

        head = F.concat(F.lit(START), escape(_one_line(turn["role"])), F.lit("\n"))
        return F.array(
            part(head, F.lit(False)),
            part(escape(turn["text"]), turn["role"] == learn_from),
            part(F.lit(END), F.lit(False)),
        )

    return F.flatten(F.transform(turns, of_turn)).cast(SEGMENT_TYPE)


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout``, the ``segments`` of the formatted chat and its whole text ``formatted``."""
    found = canonical_turns(records, layouts).withColumn("segments", segments(F.col("turns")))
    formatted = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    return found.withColumn("formatted", formatted).drop("turns")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, read back from its text, as ``TURN_TYPE``."""

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        size = F.length(part) - F.length(role) - 1 - len(END)
        text = F.substring(part, F.length(role) + 2, size)
        return F.struct(_as_given(unescape(role)).alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, START.replace("|", r"\|"), -1)
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def read_loss_text(parts: Column) -> Column:
    """All text under the loss mask of ``segments``, as it was before formatting."""
    learned = F.filter(parts, lambda s: s["in_loss"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "")


def chat_digests(chats: DataFrame, *keep: str) -> DataFrame:
    """Digests of formatted chats, to compare them with their source.

    Returns the columns ``keep``, then ``n_turns`` and ``turns_sha256`` of the turns read back
    (role and text, each followed by a new line), ``loss_chars`` and ``loss_sha256`` of the text under
    the loss, and ``formatted_chars``.
    """
    read = chats.select(
        *keep,
        read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("segments")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        *keep,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def unknown_layouts(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``fingerprint, paths, records`` of the records that fit no layout, to see what to add."""
    schema = records.schema
    known = sorted(reduce(set.union, (layout.paths() for layout in layouts)))
    filled = [F.when(_filled(schema, path), F.lit(path)) for path in known if _filled(schema, path) is not None]
    rest = canonical_turns(records, layouts).where(F.col("layout").isNull())
    return rest.groupBy("fingerprint", F.array_compact(F.array(*filled)).alias("paths")).agg(F.count(F.lit(1)).alias("records"))

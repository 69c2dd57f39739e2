"""Chat records of many layouts as one template with a loss mask.

Records arrive as JSON in whatever layout their source uses.  The nested field
paths of a record are hashed to a fingerprint, which selects a declared mapping
to canonical turns (role and text); records with further metadata are mapped by
the fields that a mapping needs.  Turns are then written with a template that
marks where each begins and ends; the same control strings inside a text are
escaped so that reading back gives the text unchanged.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.arrow_rows import FROM, map_values

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """A record layout.

    ``turns`` lists (role or the path of the role, path of the text).  Paths are
    field names joined by dots, with ``[]`` after a list; a role that is no path
    of the record stands for itself.  Paths in ``optional`` may be missing.
    """

    name: str
    turns: tuple[tuple[str, str], ...]
    optional: tuple[str, ...] = ()
    extra: tuple[str, ...] = ()


LAYOUTS = (
    Layout("role and text", (("role", "text"),)),
    Layout("role and content", (("role", "content"),)),
    Layout("speaker and value", (("from", "value"),)),
    Layout("messages", (("messages[].role", "messages[].content"),)),
    Layout("conversations", (("conversations[].from", "conversations[].value"),), extra=("id",), optional=("id",)),
    Layout("prompt and completion", (("user", "prompt"), ("assistant", "completion"))),
    Layout("prompt and response", (("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout(
        "instruction",
        (("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")),
        optional=("system", "input"),
    ),
    Layout("question and answer", (("user", "question"), ("assistant", "answer"))),
)

#: Names that sources use for the canonical roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(value, path: str = "") -> set[str]:
    """Paths of all leaves of a record."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{path}[]") for v in value)) if value else {f"{path}[]"}
    return {path}


def fingerprint(paths: set[str]) -> int:
    """A signed 64-bit hash of a set of field paths."""
    return int.from_bytes(xxhash.xxh64_digest("\n".join(sorted(paths)).encode("utf-8")), "big", signed=True)


def known_layouts(layouts: tuple[Layout, ...] = LAYOUTS) -> dict[int, Layout]:
    """Layouts by the fingerprint of every set of fields they may have."""
    found = {}
    for layout in layouts:
        fixed = _turn_fields(layout) | set(layout.extra)
        for size in range(len(layout.optional) + 1):
            for missing in combinations(layout.optional, size):
                found.setdefault(fingerprint(fixed - set(missing)), layout)
    return found


def _turn_fields(layout: Layout) -> set[str]:
    return {text for _, text in layout.turns} | {role for role, _ in layout.turns if _is_path(role, layout)}


def _overlap(a: str, b: str) -> bool:
    """Whether two paths are equal or one lies within the other."""
    return a == b or a.startswith((f"{b}.", f"{b}[")) or b.startswith((f"{a}.", f"{a}["))


def layout_with_metadata(paths: set[str], layouts: tuple[Layout, ...] = LAYOUTS) -> Layout | None:
    """The layout whose fields a record has beside metadata.

    A field that holds a role or text in any layout is no metadata: a record
    with one that its layout does not use has no layout, rather than lose it.
    """
    texts = set().union(*map(_turn_fields, layouts))
    for layout in layouts:
        fields = _turn_fields(layout)
        if fields - set(layout.optional) <= paths and not any(_overlap(p, t) for p in paths - fields for t in texts):
            return layout
    return None


def _is_path(role: str, layout: Layout) -> bool:
    return "[]" in role or len(layout.turns) == 1


def _values(record, path: str) -> list:
    """All values at a path, in order; null for an item of a list that lacks the field."""
    found, items = [record], False
    for step in path.split("."):
        name, many = step.removesuffix("[]"), step.endswith("[]")
        found = [x.get(name) for x in found if isinstance(x, dict) and (items or name in x)]
        items |= many
        if many:
            found = [y for x in found if isinstance(x, list) for y in x]
    return found


def _text(value) -> str:
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def record_turns(record, layout: Layout) -> list[tuple[str, str]]:
    """Canonical (role, text) turns of a record; of several texts of one role in a row, each is a turn."""
    turns = []
    for role, text in layout.turns:
        texts = _values(record, text)
        roles = _values(record, role) if _is_path(role, layout) else [role] * len(texts)
        turns += [(_text(ROLE_NAMES.get(r, r) if isinstance(r, str) else r), _text(t)) for r, t in zip(roles, texts, strict=True)]
    return turns


def canonical_turns(df: DataFrame, keep: list[str], record: str = "record") -> DataFrame:
    """Columns ``keep``, ``fingerprint``, ``layout``, ``place`` in the record, ``role`` and ``text``: a row per turn.

    A null role or text is an empty one, and metadata is ignored.  A record of unknown layout, or that is
    no JSON, gives one row with a null ``layout``, ``role`` and ``text``, so that
    it can be counted and a mapping added; a known layout with an empty list of
    messages gives no row.  Repeated records give repeated turns.
    """
    layouts = known_layouts()

    def run(records: list[bytes | None]) -> dict[str, list]:
        out: dict[str, list] = {FROM: [], "fingerprint": [], "layout": [], "place": [], "role": [], "text": []}
        for i, content in enumerate(records):
            try:
                parsed = json.loads(content) if content is not None else None
            except ValueError:
                parsed = None
            paths = field_paths(parsed)
            mark = fingerprint(paths)
            layout = (layouts.get(mark) or layout_with_metadata(paths)) if isinstance(parsed, dict) else None
            turns = record_turns(parsed, layout) if layout else [(None, None)]
            for place, (role, text) in enumerate(turns):
                row = (i, mark, layout and layout.name, place, role, text)
                for column, value in zip(out.values(), row, strict=True):
                    column.append(value)
        return out

    return map_values(df, keep, record, "fingerprint BIGINT, layout STRING, place INT, role STRING, text STRING", run)


def escaped(text: Column) -> Column:
    r"""The text with a backslash more in every ``<|``, ``<\|``, ``<\\|``: no control string is left, and none is lost."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def formatted(turns: DataFrame) -> DataFrame:
    """``turns`` with ``formatted``, the turn in the template, and ``loss_start`` and ``loss_end``.

    A conversation is the concatenation of its turns.  The two positions (code
    points from the turn's start) hold the text that a model should learn to
    write; they are equal for turns of other roles.  A line feed in a role is
    written as a space.  Null roles and texts are empty.
    """
    role = F.regexp_replace(escaped(F.coalesce("role", F.lit(""))), "\n", " ")
    head = F.concat(F.lit(START), role, F.lit("\n"))
    text = escaped(F.coalesce("text", F.lit("")))
    start = F.length(head)
    return (
        turns.withColumn("formatted", F.concat(head, text, F.lit(END + "\n")))
        .withColumn("loss_start", start)
        .withColumn("loss_end", start + F.when(F.col("role") == LEARNED_ROLE, F.length(text)).otherwise(0))
    )


class _Digest:
    """What a conversation's formatted turns hold, added up turn by turn."""

    def __init__(self) -> None:
        self.turns = self.loss_chars = self.chars = 0
        self.whole = True
        self.content, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, turn: str | None, loss_start: int, loss_end: int) -> None:
        if turn is None:
            self.whole = False
            return
        role, _, text = turn.removeprefix(START).removesuffix(END + "\n").partition("\n")
        if not turn.startswith(START) or not turn.endswith(END + "\n") or START in text or END in text:
            raise ValueError("a formatted turn has control strings out of place")
        self.turns += 1
        self.chars += len(turn)
        self.content.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
        learned = unescape(turn[loss_start:loss_end])
        self.loss_chars += len(learned)
        self.loss.update(learned.encode())


def read_back(turns: DataFrame, conversation: str, order: list[Column]) -> DataFrame:
    """Digests of each conversation as read back from its formatted turns.

    ``n_turns``, ``turns_sha256`` (role, line feed, text, line feed for each
    turn), ``loss_chars``, ``loss_sha256`` and ``formatted_chars``.  The turns of
    a conversation pass by in order and are added up one at a time, so a very
    long conversation needs no more memory than a short one.  A conversation with
    a null turn is left out.
    """
    key = turns.schema[conversation].dataType.simpleString()
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, kind = None, None, None

        def result() -> pa.RecordBatch:
            row = (digest.turns, digest.content.hexdigest(), digest.loss_chars, digest.loss.hexdigest(), digest.chars)
            return pa.RecordBatch.from_arrays(
                [pa.array([now], kind), *(pa.array([value]) for value in row)], names=[conversation, *names]
            )

        done: list[pa.RecordBatch] = []
        for batch in batches:
            kind = batch.schema.field(0).type
            for this, turn, start, end in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if digest is None or this != now:
                    if digest and digest.whole:
                        done.append(result())
                    now, digest = this, _Digest()
                digest.add(turn, start, end)
            yield from pa.Table.from_batches(done).combine_chunks().to_batches() if done else []
            done = []
        if digest and digest.whole:
            yield result()

    columns = [conversation, "formatted", "loss_start", "loss_end"]
    return (
        turns.repartition(conversation)
        .sortWithinPartitions(conversation, *order)
        .select(*columns)
        .mapInArrow(
            run,
            f"{conversation} {key}, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, "
            "formatted_chars BIGINT",
        )
    )


def formatted_digests(records: DataFrame) -> DataFrame:
    """Format records (``conv_id``, ``turn``, ``record``) and read the conversations back.

    Records are taken by ``turn``, those without one last; records with the same
    ``turn`` by role and text.  A conversation with a record of unknown layout is
    left out as a whole; ``unknown_records`` names it.
    """
    turns = formatted(canonical_turns(records, ["conv_id", "turn"]))
    turns = turns.withColumn("formatted", F.when(F.col("layout").isNotNull(), F.col("formatted")))
    return read_back(turns, "conv_id", [F.col("turn").asc_nulls_last(), F.col("place"), F.col("role"), F.col("text")])


def unknown_records(records: DataFrame) -> DataFrame:
    """``conv_id``, ``fingerprint`` and ``records``: how many records of each unknown layout a conversation has."""
    unknown = canonical_turns(records, ["conv_id"]).where("layout IS NULL")
    return unknown.groupBy("conv_id", "fingerprint").agg(F.count("*").alias("records"))

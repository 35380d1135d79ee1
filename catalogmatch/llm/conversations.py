"""Repair the structure of chat conversations at the least cost.

A sound conversation starts with an optional system turn and then alternates
between user and assistant, ending with the assistant. Turns can be kept,
given another role, deleted or inserted. The cheapest repair comes from
weighted interval parsing with a grammar in Chomsky normal form: a
non-terminal ``[p, q]`` stands for the turns that lead from state ``p`` to
state ``q``, and its rules are ``[p, q] -> [p, r] [r, q]``. Each span of turns
has a cell with the cheapest (cost, edits) of every non-terminal; the cells of
single turns are closed under insertion, and longer spans combine two shorter
ones. As the states carry all that matters across a border, one split of each
span gives the same minimum as all of them, so the cells needed are those of
halves, quarters and so on.

A conversation is cut into pieces of neighbouring turn numbers, which are
worked on by different tasks; only their cells meet.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache, reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from catalogmatch import session
from catalogmatch.llm.frames import pa_type, stored

#: Costs of giving a turn another role, deleting it, inserting one, and keeping a truncated text.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Turn numbers of a piece.
PIECE_TURNS = 256

#: The state after each role; a conversation starts in state 0 and may end in 0 or ``ASSISTANT``.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What may follow each state, besides a first system turn.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Pairs of states in the order in which a cell's entries are written.
PAIRS = [(p, q) for p in range(4) for q in range(4)]

Cell = dict[tuple[int, int], tuple[int, str]]


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans.

    Two entries of the same span and cost never begin with one another, as
    they hold as many turns, so the lesser of two stays the lesser whatever
    is put before or behind it.
    """
    out: Cell = {}
    for (p, r), (cost, edits) in left.items():
        for q in range(4):
            if (r, q) in right:
                more, rest = right[r, q]
                entry = (cost + more, edits + rest)
                if (p, q) not in out or entry < out[p, q]:
                    out[p, q] = entry
    return out


def _insertions() -> Cell:
    """The cheapest way to get from each state to each other by inserted turns alone."""
    out: Cell = {}
    for p in range(4):
        state, cost, edits = p, 0, ""
        while (p, state) not in out:
            out[p, state] = (cost, edits)
            state, cost, edits = NEXT[state], cost + INSERT, edits + "I"
    return out


INSERTIONS = _insertions()


@lru_cache(maxsize=200_000)
def span_cell(turns: str) -> Cell:
    """The cell of a span of turns, one letter each.

    ``s``, ``u``, ``a`` and ``o`` stand for the roles system, user, assistant
    and any other; in upper case the text is truncated; ``x`` must be deleted.
    """
    if len(turns) > 1:
        middle = len(turns) // 2
        return combine(span_cell(turns[:middle]), span_cell(turns[middle:]))
    cell: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if turns != "x":
        extra = TRUNCATED if turns.isupper() else 0
        role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(turns.lower())
        for p, q in NEXT.items():
            cell[p, q] = (extra, "K") if role == q else (REROLE + extra, "R")
        if role == SYSTEM:
            cell[START, SYSTEM] = (extra, "K")
    return combine(combine(INSERTIONS, cell), INSERTIONS)


def cheapest(cell: Cell) -> tuple[int, str]:
    """Cost and edits of the best repair of a whole conversation."""
    return min(cell[end] for end in ((START, START), (START, ASSISTANT)) if end in cell)


def _joined(cells: list[Cell]) -> Cell:
    """The cell of many neighbouring spans, combined pairwise so that edits are copied few times."""
    while len(cells) > 1:
        cells = [reduce(combine, cells[k : k + 2]) for k in range(0, len(cells), 2)]
    return cells[0]


def _by_turn(edits: str, turns: int) -> list[str]:
    """Edits cut behind each turn of the conversation; those left at the end go to the last one."""
    out, start = [], 0
    for end, edit in enumerate(edits, 1):
        if edit != "I":
            out.append(edits[start:end])
            start = end
    out[-1] += edits[start:]
    assert len(out) == turns
    return out


def _turns(conversations: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Every turn with the piece it is in and its place in the order, which ``at`` holds."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    name = F.coalesce(F.col(role).cast("string"), F.lit(""))
    number = F.col(turn).cast("long")
    # Turns without a number come first; they are dealt by role and first letters, which keeps their order.
    beginning = F.when(number.isNull(), F.struct(name.alias("role"), F.substring(body, 1, 2).alias("head")))
    piece = F.struct(F.floor(number / PIECE_TURNS).alias("block"), beginning.alias("beginning"))
    at = F.struct(number.alias("turn"), name.alias("role"), F.substring(body, 1, 32).alias("head"), F.md5(body).alias("digest"))
    return conversations.select(F.col(conv_id).alias("conv"), piece.alias("piece"), at.alias("at"), name.alias("role"), body.alias("text"))


def _pieces(turns: DataFrame) -> DataFrame:
    """One row for each piece of a conversation: its turns as letters, counts of faults, and its cell."""
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    initial = F.substring("role", 1, 1)
    narrow = turns.select("conv", "piece", "at", "role", F.col("at.digest").alias("digest"), initial.alias("initial"), last.alias("last"))
    # A repeated turn has the same role and text as an earlier one.
    copy = F.row_number().over(Window.partitionBy("conv", "role", "digest").orderBy("at"))
    fault = F.when(F.col("last") == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    rows = narrow.withColumn("copy", copy).withColumn("fault", fault).select("conv", "piece", "fault", F.struct("at", letter.alias("letter"), known.alias("initial")).alias("row"))

    def count(kind: str) -> Column:
        return F.count_if(F.col("fault") == kind).alias(kind)

    number = F.col("row.at.turn")
    grouped = rows.groupBy("conv", "piece").agg(
        F.array_sort(F.collect_list("row")).alias("rows"), count("blank"), count("duplicate"), count("truncated"),
        F.min(number).alias("first_turn"), F.max(number).alias("last_turn"),
    )

    @F.arrow_udf("struct<costs: array<bigint>, edits: array<string>>")
    def cell(letters: pa.Array) -> pa.Array:
        cells = [span_cell(turns) for turns in letters.to_pylist()]
        costs = pa.array([[c[p][0] if p in c else None for p in PAIRS] for c in cells], pa.list_(pa.int64()))
        edits = pa.array([[c[p][1] if p in c else None for p in PAIRS] for c in cells], pa.list_(pa.string()))
        return pa.StructArray.from_arrays([costs, edits], ["costs", "edits"])

    def joined(field: str) -> Column:
        return F.array_join(F.transform("rows", lambda r: r[field]), "")

    turn_numbers = F.size(F.array_distinct(F.filter(F.transform("rows", lambda r: r["at"]["turn"]), lambda t: t.isNotNull())))
    return grouped.select(
        "conv", "piece", "blank", "duplicate", "truncated", "first_turn", "last_turn", turn_numbers.cast("long").alias("turn_numbers"),
        joined("initial").alias("initials"), joined("letter").alias("letters"),
    ).withColumn("cell", cell("letters"))


def _illegal(initials: str) -> int:
    """Neighbours that may not follow one another."""
    return len(initials) - 1 - initials.count("su") - initials.count("ua") - initials.count("au")


REPAIR_SCHEMA = "illegal long, cost long, edits string, pieces array<struct<edits: array<string>, places: array<bigint>>>"


def _whole(pieces: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the best repair, also cut up by piece."""
    in_order = F.array_sort(F.collect_list(F.struct("piece", "initials", "cell")))
    whole = pieces.groupBy("conv").agg(
        F.sum("blank").alias("blank"), F.sum("duplicate").alias("duplicate"), F.sum("truncated").alias("truncated"),
        F.coalesce(F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turn_numbers"), F.lit(0)).alias("gaps"), in_order.alias("parts"),
    )

    kind = StructType.fromDDL(REPAIR_SCHEMA)
    arrow_kind = pa_type(kind)

    @F.arrow_udf(kind)
    def repair(parts: pa.Array) -> pa.Array:
        out = []
        for spans in parts.to_pylist():
            cells = [
                {p: (c, e) for p, c, e in zip(PAIRS, s["cell"]["costs"], s["cell"]["edits"], strict=True) if c is not None} for s in spans
            ]
            cost, edits = cheapest(_joined(cells))
            initials = [s["initials"] for s in spans]
            by_turn, place, first, cut = _by_turn(edits, sum(map(len, initials))), 0, 0, []
            for letters in initials:
                own, places = by_turn[first : first + len(letters)], []
                for edit in own:
                    places.append(place)
                    place += len(edit) - edit.count("D")
                cut.append({"edits": own, "places": places})
                first += len(letters)
            out.append({"illegal": _illegal("".join(initials)), "cost": cost, "edits": edits, "pieces": cut})
        return pa.array(out, arrow_kind)

    found = whole.withColumn("repair", repair("parts"))
    return found.select(
        "conv", "gaps", "blank", "duplicate", "truncated", "repair.illegal", "repair.cost", "repair.edits",
        F.arrays_zip(F.col("parts.piece").alias("piece"), F.col("repair.pieces").alias("repair")).alias("pieces"),
    )


def repair_conversations(
    conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest repair of every conversation and apply it.

    Returns two DataFrames. The first has a row for each conversation: its id,
    ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated``
    (turns by their first fault), ``illegal`` (neighbours whose roles may not
    follow one another), ``cost`` and ``edits``: one letter each for keep, rerole,
    delete and insert, in order; of equally cheap repairs the first in the
    alphabet. The second has the repaired turns: the id, ``place`` from 0,
    role and text.

    Turns are taken by number, those without one first, then by role and text.
    Null roles and texts count as empty, rows without an id as one
    conversation, and repeated rows as duplicate turns. Other columns are not
    read. The edits of a conversation are one value, so they must fit in one.
    """
    session.ship_package(conversations.sparkSession)
    turns = _turns(conversations, conv_id, turn, role, text)
    found = stored(_whole(_pieces(turns)), "repairs")
    pieces = found.select("conv", F.length(F.regexp_replace("edits", "D", "")).alias("kept"), F.explode("pieces").alias("p")).select(
        F.col("conv").alias("of"), F.col("p.piece").alias("in"), "kept", F.col("p.repair.edits").alias("edits"), F.col("p.repair.places").alias("places")
    )
    place = F.row_number().over(Window.partitionBy("conv", "piece").orderBy("at"))
    rows = turns.withColumn("k", place).join(pieces, F.col("conv").eqNullSafe(F.col("of")) & F.col("piece").eqNullSafe(F.col("in")))
    edited = rows.select("conv", "kept", "role", "text", F.element_at("places", F.col("k")).alias("first"), F.posexplode(F.split(F.regexp_replace(F.element_at("edits", F.col("k")), "D", ""), "")).alias("more", "edit"))
    number = F.col("first") + F.col("more")
    # An odd number of turns means that a system turn comes first.
    due = F.when((number - F.col("kept") % 2) % 2 == 0, "user").otherwise("assistant")
    repaired = edited.where("edit <> ''").select(
        F.col("conv").alias(conv_id), number.alias("place"), F.when(F.col("edit") == "K", F.col("role")).otherwise(due).alias(role),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias(text),
    )
    return found.drop("pieces").withColumnRenamed("conv", conv_id), repaired


def conversation_digests(turns: DataFrame, conv_id: str = "conv_id", place: str = "place", role: str = "role", text: str = "text") -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines, as lowercase hex.

    A digest depends on all bytes in order, so a conversation's turns pass
    through one task; they are read one after the other and not held.
    """
    ordered = turns.select(F.col(conv_id).alias("conv"), place, F.concat_ws(":", role, text).alias("line"))
    ordered = ordered.repartition("conv").sortWithinPartitions("conv", place).drop(place)

    def digest(batches):
        current = state = None
        for batch in batches:
            done = []
            for conv, rows in groupby(zip(batch["conv"].to_pylist(), batch["line"].to_pylist(), strict=True), lambda row: row[0]):
                lines = "\n".join(line for _, line in rows).encode()
                if state is not None and conv == current:
                    state.update(b"\n" + lines)
                    continue
                if state is not None:
                    done.append((current, state.hexdigest()))
                current, state = conv, hashlib.sha256(lines)
            yield written(done)
        if state is not None:
            yield written([(current, state.hexdigest())])

    schema = StructType([ordered.schema["conv"], *StructType.fromDDL("sha256 string")])

    def written(done: list) -> pa.RecordBatch:
        kinds = [pa_type(field.dataType) for field in schema]
        return pa.RecordBatch.from_arrays([pa.array([row[k] for row in done], kind) for k, kind in enumerate(kinds)], schema.names)

    return ordered.mapInArrow(digest, schema).withColumnRenamed("conv", conv_id)

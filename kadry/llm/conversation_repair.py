"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or has exchanges of a user's and an assistant's turn,
after one system turn at most.  The edits are: Keep a turn (free), Rerole it to user
or assistant (2), Delete it (3) or Insert an empty turn of the user or assistant (2).
Blank turns and repeats of an earlier turn of the conversation must be deleted; a turn
cut off before its end costs 1 if it stays.

The cheapest repair is a lightest derivation.  An item says: these turns take the
conversation from one state to another.  Two adjacent items make a longer one, whose
value is the sum of their costs and the chain of their edits.  Items wait in an agenda
and are final when popped.  That needs each derived item to come after those it is
made of, and better parts to make a better whole; values are therefore ordered by
cost, then turns covered, then edits.  (For the same turns, states and cost, no chain
of edits is the start of another: the rest would be insertions, which cost.)

Conversations are cut into blocks of 256 turns, whose items are found in separate
tasks and then joined 256 at a time, so a very long conversation spreads over many
tasks.  Turns are ordered by turn number (nulls first), role and text.  Null roles and
texts count as one space.  A role is known by its first letter: s, u or a; turns with
another one can't be kept as they are.  Rows without a conversation id form one
conversation.  Without rows the results are empty.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kadry.llm.tables import stored
from kadry.operators.sequences import keyed_sequence

BLOCK = 256
BLANKS = " \t\n\x0b\x0c\r"

#: States of a repaired conversation: nothing yet, or its last turn's role.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
#: The user's or assistant's turn that may follow each state.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Letters of edits in a script, in the order of their initials D, I, K, R; the
#: second letter of a pair makes an assistant's turn, the first a user's.
INSERT, REROLE = {USER: "I", ASSISTANT: "J"}, {USER: "R", ASSISTANT: "S"}

_ITEMS = "array<struct<before: int, after: int, cost: long, script: string>>"

Item = tuple[int, int, int, str]


def turn_items(sign: str) -> list[Item]:
    """The edits of one turn, as items (state before, state after, cost, edits).

    Its sign is s, u, a or o (another role), upper case if the text is cut off,
    or x if it must be deleted."""
    found = [(state, state, 3, "D") for state in NEXT]
    if sign == "x":
        return found
    cut_off = int(sign.isupper())
    if sign in "sS":
        found.append((START, SYSTEM, cut_off, "K"))
    for before, after in NEXT.items():
        if sign.lower() == {USER: "u", ASSISTANT: "a"}[after]:
            found.append((before, after, cut_off, "K"))
        found.append((before, after, 2 + cut_off, REROLE[after]))
    return found


def lightest(steps: list[list[Item]]) -> list[Item]:
    """The lightest item over all steps for each pair of states.

    A step lists the items of one turn or block.  Items over the last steps grow
    towards the first one."""
    before_state: list[dict[int, list[Item]]] = []
    for step in steps:
        by_after: dict[int, list[Item]] = {}
        for item in step:
            by_after.setdefault(item[1], []).append(item)
        before_state.append(by_after)
    agenda = [(0, 0, "", end, end) for end in NEXT]
    final: set[tuple[int, int, int]] = set()
    found = []
    while agenda:
        cost, covered, script, state, end = heapq.heappop(agenda)
        if (covered, state, end) in final:
            continue
        final.add((covered, state, end))
        if covered == len(steps):
            found.append((state, end, cost, script))
        else:
            for before, _, own, edits in before_state[-1 - covered].get(state, ()):
                heapq.heappush(agenda, (cost + own, covered + 1, edits + script, before, end))
        for before, after in NEXT.items():
            if after == state:
                heapq.heappush(agenda, (cost + 2, covered, INSERT[after] + script, before, end))
    return found


@lru_cache(100_000)
def _block_items(signs: str) -> list[Item]:
    return lightest([turn_items(sign) for sign in signs])


def _as_structs(items: list[Item]) -> list[dict]:
    return [dict(zip(("before", "after", "cost", "script"), item)) for item in items]


def _numbered(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """All turns with ``place`` (from 1) in their conversation, their ``sign``,
    fault flags and the turn before."""
    key = F.coalesce(F.concat(F.lit("="), F.col(conversation).cast("string")), F.lit(""))
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        key.alias("key"),
        F.col(turn).alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"),
        F.coalesce(text, F.lit(" ")).alias("text"),
        F.lit(1).alias("place"),
    )
    rows = rows.withColumn("same", F.sha2(F.to_json(F.struct("key", "role", "text")), 256))
    rows = keyed_sequence(rows, "same", ["turn"]).withColumn("again", ~F.col("_first")).drop("_first", "same")
    last = F.expr(f"right(rtrim('{BLANKS}', text), 1)")
    rows = rows.withColumns({"initial": F.left("role", F.lit(1)), "last": last})
    fault = F.when(F.col("last") == "", "blank").when(F.col("again"), "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
    letter = F.when(F.col("initial").isin(*"sua"), F.col("initial")).otherwise("o")
    sign = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    rows = rows.withColumn("fault", fault).withColumn("sign", sign)
    rows = keyed_sequence(rows, "key", ["turn", "role", "text", "again"], lag_cols=["initial", "turn"], count_col="place")
    return rows.withColumn("place", F.col("running_place")).drop("running_place", "last", "again")


def _faults(rows: DataFrame) -> DataFrame:
    """Per conversation: gaps in the turn numbers, turns by fault, and adjacent
    turns whose roles may not follow each other."""
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("prev_turn"))
    illegal = ~F.concat("prev_initial", "initial").isin("su", "ua", "au")
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if(new_turn)
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    counts = [F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *faults, F.count_if(illegal).alias("illegal")]
    return rows.groupBy("key").agg(F.first("conversation").alias("conversation"), *counts)


def _scripts(rows: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation: ``key``, ``cost``, ``script``."""

    @F.arrow_udf(_ITEMS)
    def of_turns(signs: pa.Array) -> pa.Array:
        return pa.array([_as_structs(_block_items(s.as_py())) for s in signs], items_type)

    @F.arrow_udf(_ITEMS)
    def of_blocks(blocks: pa.Array) -> pa.Array:
        joined = ([[tuple(item.values()) for item in block] for block in b.as_py()] for b in blocks)
        return pa.array([_as_structs(b[0] if len(b) == 1 else lightest(b)) for b in joined], items_type)

    items_type = pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("script", pa.string())]))
    in_order = lambda value: F.transform(F.array_sort(F.collect_list(F.struct("place", value))), lambda x: x[value])
    place = F.floor((F.col("place") - 1) / BLOCK).alias("place")
    blocks = rows.groupBy("key", place).agg(F.array_join(in_order("sign"), "").alias("signs"))
    blocks = stored(blocks.select("key", "place", of_turns("signs").alias("items")))
    most = blocks.agg(F.max("place")).first()[0] or 0
    while most:
        blocks = blocks.groupBy("key", F.floor(F.col("place") / BLOCK).alias("place")).agg(in_order("items").alias("blocks"))
        blocks, most = blocks.select("key", "place", of_blocks("blocks").alias("items")), most // BLOCK
    sound = F.filter("items", lambda x: (x.before == START) & x.after.isin(*ENDS))
    best = F.array_min(F.transform(sound, lambda x: F.struct(x.cost.alias("cost"), x.script.alias("script"))))
    return blocks.select("key", best.alias("best")).select("key", "best.*")


def _apply(rows: DataFrame, scripts: DataFrame) -> DataFrame:
    # Each piece is what happens up to and with one turn; the last may only insert.
    pieces = F.posexplode(F.regexp_extract_all("script", F.lit("[IJ]*[DKRS]|[IJ]+$"), 0)).alias("place", "edits")
    pieces = scripts.select("key", "conversation", pieces).withColumn("place", (F.col("place") + 1).cast("long"))
    turns = pieces.join(rows.select("key", "place", "role", "text"), ["key", "place"], "left")

    def edited(edit):
        role = F.when(edit.isin("I", "R"), "user").when(edit.isin("J", "S"), "assistant").otherwise(F.col("role"))
        return F.struct(role.alias("role"), F.when(edit.isin("I", "J"), "").otherwise(F.col("text")).alias("text"))

    kept = F.filter(F.split("edits", ""), lambda e: ~e.isin("D", ""))
    return turns.select("key", "conversation", "place", F.posexplode(F.transform(kept, edited)).alias("part", "new")).select(
        "key", "conversation", "place", "part", "new.*"
    )


def repair(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and the turns of the repaired ones.

    The report holds ``conversation``, its ``gaps``, ``blank``, ``duplicate``,
    ``truncated`` and ``illegal`` turns, the ``cost`` of its repair and the initials of
    all edits as ``audit``.  The turns hold ``conversation``, ``role`` and ``text``,
    ordered by ``place`` and ``part``."""
    rows = stored(_numbered(turns, conversation, turn, role, text))
    report = stored(_faults(rows).join(_scripts(rows), "key"))
    repaired = _apply(rows, report)
    return report.withColumn("audit", F.translate("script", "JS", "IR")).drop("key", "script"), repaired.drop("key")


def digests(repaired: DataFrame) -> DataFrame:
    """``conversation`` and ``sha256`` of its turns as lines ``role:text``.

    A digest has to read its conversation in order: the turns of one
    conversation pass through one task, which never holds more than a batch."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running, done = None, None, []
        for batch in batches:
            for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if running is None or conversation != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conversation, hashlib.sha256(line.encode())
                else:
                    running.update(f"\n{line}".encode())
            yield pa.RecordBatch.from_arrays(_columns(done, batch), ["conversation", "sha256"])
            done = []
        if running is not None:
            yield pa.RecordBatch.from_arrays(_columns([(current, running.hexdigest())], batch), ["conversation", "sha256"])

    def _columns(done: list[tuple], batch: pa.RecordBatch) -> list[pa.Array]:
        keys, values = zip(*done) if done else ((), ())
        return [pa.array(keys, batch.schema.field(0).type), pa.array(values, pa.string())]

    rows = repaired.repartition("conversation").sortWithinPartitions("conversation", "place", "part")
    rows = rows.select("conversation", F.concat_ws(":", "role", "text").alias("line"))
    kind = repaired.schema["conversation"].dataType.simpleString()
    return rows.mapInArrow(digest, f"conversation {kind}, sha256 string")

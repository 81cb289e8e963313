"""Repairs the turns of conversations so that user and assistant alternate, at the least cost of edits.

A good conversation reads user, assistant, user, assistant and so on, with one
system turn before it at most.  The turns are aligned to alternating role
strings of every feasible length (Wagner-Fischer), inside the band that the cost
of a plain alignment allows (Ukkonen).  Lengths that cost the same are told apart by
their edits, read back from the tables.

Long conversations are aligned in segments.  For either role that may come next,
a segment passes on what the rest costs, so time grows with the number of turns
and the result is that of one alignment of the whole.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

#: Costs of edits; a truncated turn that stays adds one.
DELETE, INSERT, REROLE = 3, 2, 2
#: Turns that are aligned together.
SEGMENT = 48
#: Rows of one Arrow batch of repaired turns.
BATCH = 1000

NEVER = 1 << 60
ROLES = {"u": "user", "a": "assistant"}
OTHER = {"u": "a", "a": "u"}
#: Role initials that may follow each other, as character codes.
LEGAL = {tuple(map(ord, pair)) for pair in ("su", "ua", "au")}
FAULTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
TEXT = r"[^\x20\x09-\x0D]"
#: A text whose last character other than white space ends a sentence.
ENDED = r"[.!?][\x20\x09-\x0D]*\z"

Turn = tuple[str, int]  # the initial of its role, and 1 if it is truncated


def align(turns: list[Turn], after: str) -> list[list[int]]:
    """Costs of turning the last turns into alternating roles after which ``after`` comes next.

    ``align(...)[i][band + k]`` is for the turns from i on and k roles more than there are turns.
    """
    n = len(turns)
    band = 1 + sum(role != (after if (n - i) % 2 == 0 else OTHER[after]) for i, (role, _) in enumerate(turns))
    width = 2 * band + 1
    rows = [[NEVER] * width for _ in range(n + 1)]
    rows[n][band] = 0
    for i in range(n - 1, -1, -1):
        (role, truncated), below, row = turns[i], rows[i + 1], rows[i]
        for k in range(max(0, band - n + i), width):
            length = n - i + k - band
            best = below[k + 1] + DELETE if k + 1 < width else NEVER
            if length:
                wanted = OTHER[after] if length % 2 else after
                best = min(best, below[k] + truncated + (0 if role == wanted else REROLE))
                if k:
                    best = min(best, row[k - 1] + INSERT)
            row[k] = best
    return rows


def read_back(turns: list[Turn], after: str, rows: list[list[int]], i: int, k: int) -> str:
    """The least of the cheapest edits in an alignment table from the turn i and column k on."""
    n, band, edits = len(turns), len(rows[0]) // 2, []
    while i < n:
        cost, length = rows[i][k], n - i + k - band
        role, truncated = turns[i]
        if k + 1 < len(rows[i]) and rows[i + 1][k + 1] + DELETE == cost:
            edits.append("D")
            i, k = i + 1, k + 1
        elif k and length and rows[i][k - 1] + INSERT == cost:
            edits.append("I")
            k -= 1
        else:
            edits.append("K" if role == (OTHER[after] if length % 2 else after) else "R")
            i += 1
    return "".join(edits)


def _lengths(tables: dict, i: int, n: int, role: str, rest: dict) -> Iterator[tuple[int, str, int, bool]]:
    """Cost, next role and column of every length with which turns from i on can begin with ``role``.

    ``rest`` has the costs of what follows by next role, and under "first" that
    of a non-empty rest; a role "first" asks for at least one role in all.
    """
    for after, rows in tables.items():
        band = len(rows[0]) // 2
        for k, cost in enumerate(rows[i]):
            length = n - i + k - band
            if cost < NEVER and (after if length % 2 == 0 else OTHER[after]) == ("u" if role == "first" else role):
                still = role == "first" and length == 0
                yield cost + rest["first" if still else after], after, k, still


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """Least cost of a repair and its edits: Keep, Rerole, Delete and Insert, by their initials.

    Of equally cheap repairs the one whose initials come first in ASCII order.
    """
    segments = [turns[i : i + SEGMENT] for i in range(0, len(turns), SEGMENT)]
    rests = [{"u": 0, "a": INSERT, "first": 2 * INSERT}]  # what the end costs: missing roles are inserted there
    opening = (NEVER, 0)  # cost with a system turn kept in front, and minus the number of turns deleted before it
    for s in range(len(segments) - 1, -1, -1):
        part, rest = segments[s], rests[-1]
        tables = {after: align(part, after) for after in "ua"}
        for i, (role, truncated) in enumerate(part):
            if role == "s":
                before = s * SEGMENT + i
                cost = min(x[0] for x in _lengths(tables, i + 1, len(part), "first", rest))
                opening = min(opening, (DELETE * before + truncated + cost, -before))
        rests.append({role: min(x[0] for x in _lengths(tables, 0, len(part), role, rest)) for role in ("u", "a", "first")})
    rests.reverse()

    def follow(at: int, role: str) -> str:
        edits = []
        for s in range(at // SEGMENT, len(segments)):
            part, begin = segments[s], max(at - s * SEGMENT, 0)
            tables = {after: align(part, after) for after in "ua"}
            found = list(_lengths(tables, begin, len(part), role, rests[s + 1]))
            least = min(found)[0]
            audits = [
                (read_back(part, after, tables[after], begin, k), "first" if still else after)
                for cost, after, k, still in found if cost == least
            ]
            audit, role = min(audits)
            edits.append(audit)
        return "".join(edits) + "I" * (rests[-1][role] // INSERT)

    cost = min(rests[0]["u"], opening[0])
    audits = [follow(0, "u")] if rests[0]["u"] == cost else []
    if opening[0] == cost:
        audits.append("D" * -opening[1] + "K" + follow(1 - opening[1], "first"))
    return cost, min(audits)


def with_deletions(edits: str, drop: np.ndarray) -> str:
    """Edits of all turns, from those of the turns that need not go; deletions stand as early as they can."""
    out, at = [], 0
    for gone in drop:
        if gone:
            out.append("D")
            continue
        used = at
        while edits[used] == "I":
            used += 1
        out.append(edits[at : used + 1])
        at = used + 1
    return "".join(out) + edits[at:]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)


def _plan(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row for each conversation; a turn is held in a few bytes, however many there are."""
    for conversation, turns in groupby(rows, key=lambda row: row[0]):
        roles, blanks, cuts, same = bytearray(), bytearray(), bytearray(), array("q")
        first = last = None
        distinct = 0
        for _, turn, role, text, blank, cut in turns:
            roles.append(ord(role[0]) if role and role[0] in "sua" else 0)
            blanks.append(blank)
            cuts.append(cut)
            same.append(text)
            if turn is not None:
                distinct += turn != last
                first, last = turn if first is None else first, turn
        blank = np.frombuffer(blanks, np.uint8) > 0
        duplicate = ~blank
        duplicate[np.unique(np.frombuffer(same, np.int64), return_index=True)[1]] = False
        drop = blank | duplicate
        truncated = (np.frombuffer(cuts, np.uint8) > 0) & ~drop
        illegal = sum(pair not in LEGAL for pair in zip(roles, islice(roles, 1, None)))
        cost, edits = cheapest_edits([(chr(roles[i]), int(truncated[i])) for i in np.flatnonzero(~drop)])
        yield (
            conversation, 0 if first is None else last - first + 1 - distinct, int(blank.sum()), int(duplicate.sum()),
            int(truncated.sum()), illegal, cost + DELETE * int(drop.sum()), with_deletions(edits, drop),
        )


def repair_plans(turns: DataFrame) -> DataFrame:
    """Faults of each conversation of ``turns(conv_id, turn, role, text)`` and its cheapest repair.

    Returns one row per conversation: conv_id, gaps (turn numbers that are
    missing between the first and the last), blank, duplicate (role and text
    seen earlier) and truncated turns (without a final ``.``, ``!`` or ``?``; each
    turn has one fault at most, in this order), illegal (neighbours whose roles
    may not follow each other), cost, and audit: the initials of the edits Keep,
    Rerole, Delete and Insert in order.  Blank and duplicate turns are deleted.

    Turns are taken by number, nulls first; turns of one number by role and a hash
    of the text.  A null text is blank, and a null role fits nowhere.  Rows
    without a conv_id are one conversation.  Other columns are ignored, and an empty table has no plans.
    """
    text = F.coalesce("text", F.lit(""))
    facts = turns.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), "role", F.xxhash64("role", text).alias("same"),
        (~text.rlike(TEXT)).cast("int").alias("blank"), (~text.rlike(ENDED)).cast("int").alias("cut"),
    )
    facts = facts.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "same")
    conversation = to_arrow_schema(turns.select("conv_id").schema).field(0)
    schema = pa.schema([conversation, *[pa.field(n, pa.int64()) for n in FAULTS], pa.field("audit", pa.string())])
    return facts.mapInArrow(lambda batches: _batches(_plan(_rows(batches)), schema), from_arrow_schema(schema))


def _repair(rows: Iterator[tuple]) -> Iterator[tuple[object, Iterator[tuple[str, str, str]]]]:
    """Each conversation with its repaired turns (edit, role, text); the first row of each holds its edits."""

    def repaired(members: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
        wanted = "u"
        for edit in next(members)[3]:
            role, text = (ROLES[wanted], "") if edit == "I" else next(members)[2:]
            if edit == "D":
                continue
            yield edit, ROLES[wanted] if edit == "R" else role, text
            wanted = "u" if edit == "K" and role[0] == "s" else OTHER[wanted]

    for conversation, members in groupby(rows, key=lambda row: row[0]):
        yield conversation, repaired(members)


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of each conversation in order, after a row with its edits."""
    text = F.coalesce("text", F.lit(""))
    edits = plans.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"),
                         F.col("audit").alias("text"), F.lit(0).cast("bigint").alias("same"))
    rows = turns.select("conv_id", F.lit(1).alias("kind"), F.col("turn").cast("bigint").alias("turn"), "role",
                        text.alias("text"), F.xxhash64("role", text).alias("same"))
    both = edits.unionByName(rows).repartition("conv_id")
    both = both.sortWithinPartitions("conv_id", "kind", F.col("turn").asc_nulls_first(), "role", "same")
    return both.select("conv_id", "kind", "role", "text")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations after the edits of their plans: conv_id, position (from 0), edit, role and text.

    ``plans`` are those of the same turns.  Inserted turns have an empty text.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((c, i, *turn) for c, repaired in _repair(_rows(batches)) for i, turn in enumerate(repaired))
        return _batches(found, schema)

    texts = [pa.field(n, pa.string()) for n in ("edit", "role", "text")]
    schema = pa.schema([to_arrow_schema(turns.select("conv_id").schema).field(0), pa.field("position", pa.int64()), *texts])
    return _with_plans(turns, plans).mapInArrow(repair, from_arrow_schema(schema))


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation (conv_id, repaired_sha256), written as lines ``role:text``.

    Turns are hashed as they pass, so a conversation is never held as a whole.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((c, lines_digest(repaired)) for c, repaired in _repair(_rows(batches))), schema)

    schema = pa.schema([to_arrow_schema(turns.select("conv_id").schema).field(0), pa.field("repaired_sha256", pa.string())])
    return _with_plans(turns, plans).mapInArrow(digest, from_arrow_schema(schema))


def lines_digest(repaired: Iterator[tuple[str, str, str]]) -> str:
    digest = sha256()
    for i, (_, role, text) in enumerate(repaired):
        digest.update(f"{chr(10) * (i > 0)}{role}:{text}".encode())
    return digest.hexdigest()

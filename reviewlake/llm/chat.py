"""Chat transcripts repaired at least cost and rendered with role markers.

A legal conversation is an optional system message, then user and assistant in turn, ending with the
assistant. Turns that break this are merged with the one before, relabelled, or preceded by an empty
message. The cheapest choice for a whole conversation is found by dynamic programming over the last
message's role. A stretch of turns is summed up as a small matrix of costs from role to role, so that
a conversation of any length is repaired in parts by many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm.common import stored
from reviewlake.sources.tables import read_table

#: Roles by their state; state 0 is the start of a conversation.
ROLES = ("", "system", "user", "assistant")
MERGE, INSERT, RELABEL = 1.0, 2.0, 3.0
#: Empty messages needed before a message of one role may follow another; others are not allowed.
BEFORE = {(0, 1): (), (0, 2): (), (0, 3): (2,), (1, 2): (), (1, 3): (2,), (2, 3): (), (3, 2): ()}
#: Empty messages that complete a conversation which ends in a state.
AT_END = {0: (), 1: (2, 3), 2: (3,), 3: ()}
END_COST = np.array([INSERT * len(AT_END[s]) for s in range(4)])
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: A stretch holds at most two to this power turns.
STRETCH_BITS = 16


def _costs() -> np.ndarray:
    """Cost of a turn by its given role (0: unknown), the state before and the state after."""
    out = np.full((4, 4, 4), np.inf)
    for given in range(4):
        for after in (1, 2, 3):
            label = 0.0 if given == after else RELABEL
            out[given, after, after] = MERGE + label
            for before in range(4):
                if (before, after) in BEFORE:
                    out[given, before, after] = INSERT * len(BEFORE[before, after]) + label
    return out


COSTS = _costs()


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cheapest way through two stretches, from each state to each state."""
    return (a[:, :, None] + b[None, :, :]).min(axis=1)


def cheapest_states(roles: list[int], start: int, end: int) -> list[int]:
    """The state after each turn on the cheapest way from `start` to `end`."""
    cost, back = np.full(4, np.inf), []
    cost[start] = 0
    for role in roles:
        ways = cost[:, None] + COSTS[role]
        back.append(ways.argmin(axis=0))
        cost = ways.min(axis=0)
    states = [end]
    for step in reversed(back[1:]):
        states.append(int(step[states[-1]]))
    return states[::-1]


def _message(role: int, text: str = "") -> str:
    return f"{OPEN}{ROLES[role]}\n{text}"


def rendered(before: int, after: int, text: str, last: bool) -> str:
    """A turn's part of the conversation's text; joined in order, the parts give the whole."""
    text = text.replace("<|", "< |")
    if before == after:
        out = "\n" + text
    else:
        out = "".join(_message(r) + CLOSE + "\n" for r in BEFORE[before, after])
        out = (CLOSE + "\n" if before else "") + out + _message(after, text)
    if last:
        out += CLOSE + "\n" + "".join(_message(r) + CLOSE + "\n" for r in AT_END[after])
    return out


def _stretch(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["turn", "row"], na_position="last")
    return rows.assign(state=rows["role"].map({r: i for i, r in enumerate(ROLES)})
                       .fillna(0).astype(int))


def _sum_up(rows: pd.DataFrame) -> pd.DataFrame:
    out = []
    for conv, part in _stretch(rows).groupby("conv_id", dropna=False, sort=False):
        total = COSTS[part["state"].iloc[0]]
        for state in part["state"].iloc[1:]:
            total = joined(total, COSTS[state])
        out.append((conv, part["block"].iloc[0], total.ravel().tolist()))
    return pd.DataFrame(out, columns=["conv_id", "block", "costs"])


def _connect(parts: pd.DataFrame) -> pd.DataFrame:
    """Choose the states between the stretches of one conversation."""
    parts = parts.sort_values("block")
    steps = [np.array(c).reshape(4, 4) for c in parts["costs"]]
    cost, back = np.array([0, np.inf, np.inf, np.inf]), []
    for step in steps:
        ways = cost[:, None] + step
        back.append(ways.argmin(axis=0))
        cost = ways.min(axis=0)
    states = [int((cost + END_COST).argmin())]
    for step in reversed(back):
        states.append(int(step[states[-1]]))
    states.reverse()
    return pd.DataFrame({"conv_id": parts["conv_id"], "block": parts["block"], "start": states[:-1],
                         "end": states[1:], "last": [False] * (len(steps) - 1) + [True]})


def _repair(rows: pd.DataFrame) -> pd.DataFrame:
    out = []
    for conv, part in _stretch(rows).groupby("conv_id", dropna=False, sort=False):
        begin, end, final = part[["start", "end", "last"]].iloc[0]
        after = cheapest_states(part["state"].tolist(), begin, end)
        for i, (turn, given, text, b, a) in enumerate(zip(
                part["turn"], part["state"], part["text"], [begin, *after], after)):
            done = "merged" if a == b else "inserted" if BEFORE[b, a] else "kept"
            out.append((conv, part["block"].iloc[0], len(out), turn, ROLES[a], done, given != a,
                        rendered(b, a, text or "", bool(final) and i == len(after) - 1)))
    return pd.DataFrame(out, columns=["conv_id", "block", "place", "turn", "role", "action",
                                      "relabelled", "rendered"])


def format_chats(turns: DataFrame) -> DataFrame:
    """Repair and render conversations given as (conv_id, turn, role, text).

    Returns one row per turn: conv_id, block and place (a conversation's order), turn, role (as
    repaired), action (kept, merged with the message before, or preceded by an inserted one),
    relabelled, and rendered, the turn's part of the conversation's text. Null and unknown roles are
    relabelled, null texts are empty, null turn numbers come last, repeated turns follow each other,
    and rows with a null conv_id form one conversation. Markers inside texts are defused.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.lower(F.trim("role"))
        .alias("role"), "text", F.monotonically_increasing_id().alias("row"))
    rows = stored(rows, "turns")
    order = [F.col("conv_id").asc_nulls_last(), F.col("turn").asc_nulls_last(), F.col("row")]
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "block", F.shiftright(F.monotonically_increasing_id(), STRETCH_BITS)), "turns")
    parts = rows.drop("text").groupBy("block").applyInPandas(
        _sum_up, "conv_id long, block long, costs array<double>")
    parts = stored(parts.withColumn("_blocks", F.count(F.lit(1)).over(
        Window.partitionBy("conv_id"))), "parts")
    total = F.transform(F.slice("costs", 1, 4), lambda cost, state: cost + F.get(
        F.array(*[F.lit(float(c)) for c in END_COST]), state))
    alone = parts.where("_blocks = 1").withColumn("_total", total).select(
        "conv_id", "block", F.lit(0).alias("start"),
        (F.array_position("_total", F.array_min("_total")) - 1).cast("int").alias("end"),
        F.lit(True).alias("last"))
    ways = stored(alone.unionByName(parts.where("_blocks > 1").groupBy("conv_id").applyInPandas(
        _connect, "conv_id long, block long, start int, end int, last boolean")), "ways")
    known = rows["conv_id"].eqNullSafe(ways["conv_id"]) & (rows["block"] == ways["block"])
    return rows.join(ways, known).drop(ways["conv_id"]).drop(ways["block"]).groupBy(
        "block").applyInPandas(_repair, "conv_id long, block long, place long, turn long, "
                               "role string, action string, relabelled boolean, rendered string")


def formatted_conversations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair and render all conversations; one row per turn."""
    return format_chats(read_table(spark, tables_dir, "conversations"))

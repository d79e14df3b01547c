"""Deadlocks in process-list polls: cycles of transactions that wait for each other."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsframe.operators.sessions import distinct_polls


def wait_cycles(waits: dict[str, list[str]]) -> dict[str, str]:
    """The least member of the cycle group of each node that is on a cycle.

    A group is a largest set of nodes that all reach each other. Nodes are numbered
    as they are entered, and each takes over the least number it can reach among
    open nodes; one that keeps its own number closes its group.
    """
    number, reach, open_nodes, groups = {}, {}, [], {}
    for start in waits:
        if start in number:
            continue
        path = [(start, iter(waits[start]))]
        number[start] = reach[start] = len(number)
        open_nodes.append(start)
        while path:
            node, ahead = path[-1]
            for other in ahead:
                if other not in waits:
                    continue
                if other not in number:
                    number[other] = reach[other] = len(number)
                    open_nodes.append(other)
                    path.append((other, iter(waits[other])))
                    break
                if other in reach:
                    reach[node] = min(reach[node], number[other])
            else:
                path.pop()
                if path:
                    reach[path[-1][0]] = min(reach[path[-1][0]], reach[node])
                if reach[node] == number[node]:
                    at = open_nodes.index(node)
                    group, open_nodes[at:] = open_nodes[at:], []
                    for member in group:
                        del reach[member]
                        if len(group) > 1:
                            groups[member] = min(group)
    return groups


def deadlock_cycles(polls: DataFrame) -> DataFrame:
    """Transactions caught in wait-for cycles, per poll of a host, with one victim a cycle.

    Transactions that merely queue behind a cycle are left out. The victim is the
    one that has waited longest, the least id among equals. A poll lists the
    sessions of one server, so one task can follow its waits.
    """
    poll = ["host", "poll_ts"]
    rows = distinct_polls(polls).where(F.col("trx_id").isNotNull())
    waits = rows.select(*poll, "trx_id", F.explode("blocked_by").alias("waits_for")).where(
        F.col("waits_for") != F.col("trx_id")).distinct()
    # Only transactions that wait themselves can be on a cycle.
    waiting = waits.select(*poll, F.col("trx_id").alias("waits_for")).distinct()
    waits = waits.join(waiting, [*poll, "waits_for"], "left_semi")

    def find(edges: pd.DataFrame) -> pd.DataFrame:
        groups = wait_cycles(edges.groupby("trx_id")["waits_for"].apply(list).to_dict())
        found = edges[poll].iloc[:1].merge(pd.DataFrame(list(groups.items()), columns=["trx_id", "cycle_id"]), how="cross")
        return found[[*poll, "trx_id", "cycle_id"]]

    schema = ", ".join(f"{name} {waits.schema[name].dataType.simpleString()}" for name in poll)
    members = waits.groupBy(*poll).applyInPandas(find, schema + ", trx_id string, cycle_id string")
    others = members.withColumnRenamed("trx_id", "waits_for")
    direct = waits.join(members, [*poll, "trx_id"]).join(others, [*poll, "cycle_id", "waits_for"])
    found = direct.groupBy(*poll, "trx_id", "cycle_id").agg(F.array_sort(F.collect_set("waits_for")).alias("waits_for"))
    found = found.join(rows.groupBy(*poll, "trx_id").agg(F.max("time_s").alias("wait_s")), [*poll, "trx_id"])
    cycle = Window.partitionBy(*poll, "cycle_id")
    return found.select(
        *poll, "trx_id", "cycle_id", F.count(F.lit(1)).over(cycle).alias("size"), "waits_for", "wait_s",
        (F.row_number().over(cycle.orderBy(F.desc("wait_s"), "trx_id")) == 1).alias("victim"))

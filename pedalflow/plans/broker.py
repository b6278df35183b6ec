"""Routing published messages to the clients that subscribed to them.

Filters are not tried on every message. The distinct topics walk down the tree that the filters form:
level by level, a topic goes on to the branch of its own level and to that of ``+``, as far as there are
filters below. A step is one join on the path taken so far, whatever the number of filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.sources.tables import distinct_by

ONE_LEVEL, ALL_LEVELS = "+", "#"


def _branches(filters: DataFrame) -> DataFrame:
    """Every path that leads to a filter, with its depth, and the filters themselves at depth -1."""
    levels = F.split("filter", "/", -1)
    named = F.when(F.element_at(levels, -1) == ALL_LEVELS, F.size(levels) - 1).otherwise(F.size(levels))
    paths = F.when(named > 0, F.transform(F.sequence(F.lit(1), named), lambda d: F.struct(d.alias("depth"), F.array_join(F.slice(levels, F.lit(1), d), "/").alias("path"))))
    whole = F.array(F.struct(F.lit(-1).alias("depth"), F.col("filter").alias("path")))
    return filters.select(F.inline(F.concat(whole, F.coalesce(paths, F.slice(whole, 1, 0))))).distinct()


def _steps(depth: int) -> Column:
    """Where a topic may go from a path of ``depth`` levels: to a filter that ends here, or one level down."""
    def step(depth: int, path: Column) -> Column:
        return F.struct(F.lit(depth).alias("depth"), path.alias("path"))

    below = lambda level: F.concat(F.col("path"), F.lit("/"), level) if depth else level
    size, level = F.size("levels"), F.get("levels", F.lit(depth))
    rest = F.when(size == depth, F.array(step(-1, F.col("path")))).otherwise(
        F.array_distinct(F.array(step(depth + 1, below(level)), step(depth + 1, below(F.lit(ONE_LEVEL)))))
    )
    ended = F.array(F.struct("depth", "path"))
    return F.when(F.col("depth") == -1, ended).otherwise(F.concat(F.array(step(-1, below(F.lit(ALL_LEVELS)))), rest))


def match_topics(topics: DataFrame, filters: DataFrame) -> DataFrame:
    """The filters that each topic matches: distinct (topic, filter).

    Levels split on '/'. '+' matches one level, a final '#' the remaining levels or none, and other
    levels compare exactly. Null topics and filters match nothing.
    """
    branches = _branches(filters.where("filter IS NOT NULL").distinct())
    deepest = branches.agg(F.max("depth")).first()[0] or 0
    found = topics.where("topic IS NOT NULL").distinct().select("topic", F.split("topic", "/", -1).alias("levels"), F.lit(0).alias("depth"), F.lit("").alias("path"))
    for depth in range(max(deepest, 0) + 1):
        ahead = found.select("topic", "levels", F.inline(_steps(depth)))
        found = ahead.join(branches, ["depth", "path"], "left_semi")
    return found.where("depth = -1").select("topic", F.col("path").alias("filter")).distinct()


def route_messages(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Every message once for each client with a matching filter: seq, client, ts, topic, payload.

    ``subscriptions`` holds (client, filter); repeated ones change nothing, and those without a client are
    ignored. Deliveries of a message with the same seq are one. A topic that carries much of the traffic is
    split among tasks by adaptive execution, as its clients come from a table of distinct topics.
    """
    wanted = subscriptions.where("client IS NOT NULL").select("client", "filter")
    matches = match_topics(messages.select("topic"), wanted.select("filter"))
    clients = matches.join(wanted, "filter").select("topic", "client").distinct()
    sent = distinct_by(messages.select("seq", "ts", "topic", "payload"), "seq")
    return sent.join(clients, "topic").select("seq", "client", "ts", "topic", "payload")

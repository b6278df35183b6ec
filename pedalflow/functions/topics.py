"""Topic predicates with MQTT subscription rules."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _check(levels: list[str]) -> None:
    for i, level in enumerate(levels):
        if "#" in level and (level != "#" or i != len(levels) - 1):
            raise ValueError("'#' must be a whole last level of the filter")
        if "+" in level and level != "+":
            raise ValueError("'+' must be a whole level of the filter")


def topic_matches(topic: Column, topic_filter: str) -> Column:
    """True where ``topic`` matches an MQTT subscription filter.

    Levels split on '/'. '+' matches exactly one level (possibly empty), a final '#' matches any
    remaining levels or none, so 'a/#' matches 'a'. Other levels compare exactly and
    case-sensitively. Filters without '+' become equality or prefix tests, which Parquet scans
    can evaluate; the others become an anchored regular expression behind a prefix test.
    """
    levels = topic_filter.split("/")
    _check(levels)
    multi = levels[-1] == "#"
    head = levels[:-1] if multi else levels
    if "+" not in head:
        exact = "/".join(head)
        if not multi:
            return topic == F.lit(exact)
        if not head:
            return F.lit(True)
        return (topic == F.lit(exact)) | topic.startswith(exact + "/")
    pattern = "/".join("[^/]*" if level == "+" else re.escape(level) for level in head)
    if multi:
        pattern += "(/.*)?" if head else ".*"
    matcher = topic.rlike("(?s)^" + pattern + r"\z")
    literal = []
    for level in head:
        if level == "+":
            break
        literal.append(level)
    if literal:
        return topic.startswith("/".join(literal) + "/") & matcher
    return matcher


def topic_in(topic: Column, topics: list[str]) -> Column:
    """Exact, case-sensitive membership in a list of topics (no wildcards, no trimming)."""
    return topic.isin(list(topics))


TEMPERATURE_ROOT = "temperature"


def is_temperature_topic(topic: Column) -> Column:
    """'temperature' itself or any topic below 'temperature/'."""
    return topic_matches(topic, TEMPERATURE_ROOT + "/#")


def sensor_of(topic: Column) -> Column:
    """The part of a temperature topic after 'temperature/'; '' for the bare topic."""
    prefix = TEMPERATURE_ROOT + "/"
    return F.when(topic == F.lit(TEMPERATURE_ROOT), F.lit("")).when(
        topic.startswith(prefix), F.substring(topic, len(prefix) + 1, 1 << 30)
    )

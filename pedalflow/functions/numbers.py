"""Reading message payloads as numbers, and exact primality of 64-bit integers."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

# Characters removed from both ends of a payload before it is read: space, tab, CR and LF.
PAYLOAD_TRIM = " \t\r\n"
# An integer: optional sign and ASCII digits; it must also fit a signed 64-bit value.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A real: a decimal literal with a point, an exponent, or both.
REAL_PATTERN = r"^[+-]?(([0-9]+[.][0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|[0-9]+[eE][+-]?[0-9]+)\z"

# Trial division inside the JVM stays cheap below this value; larger values go to Miller-Rabin.
SMALL_PRIME_LIMIT = 1 << 16


def trimmed(payload: Column) -> Column:
    return F.trim(payload, F.lit(PAYLOAD_TRIM))


def integer_value(text: Column) -> Column:
    """The 64-bit integer written in ``text`` (already trimmed), else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def real_value(text: Column) -> Column:
    """The nearest double to the decimal literal in ``text`` (already trimmed), else null."""
    return F.when(text.rlike(REAL_PATTERN), text.try_cast("double"))


def with_number_columns(df, payload: str = "payload", prefix: str = ""):
    """Add ``kind`` ('integer', 'real' or 'invalid'), ``int_value`` and ``real_value``."""
    text = trimmed(F.col(payload))
    df = df.withColumn(f"{prefix}int_value", integer_value(text))
    df = df.withColumn(f"{prefix}real_value", real_value(text))
    iv, rv = F.col(f"{prefix}int_value"), F.col(f"{prefix}real_value")
    kind = F.when(iv.isNotNull(), "integer").when(rv.isNotNull(), "real").otherwise("invalid")
    return df.withColumn(f"{prefix}kind", kind)


def numeric_reading(payload: Column) -> Column:
    """A payload read as a double when it is an integer (64-bit) or a real literal, else null."""
    text = trimmed(payload)
    return F.coalesce(integer_value(text).cast("double"), real_value(text))


# The first twelve primes. Miller-Rabin with these bases is exact for every n < 3.3e24, which
# covers all 64-bit integers.
MILLER_RABIN_BASES = (2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37)


def _is_prime_int(n: int) -> bool:
    if n < 2:
        return False
    for p in MILLER_RABIN_BASES:
        if n % p == 0:
            return n == p
    d, s = n - 1, 0
    while d % 2 == 0:
        d //= 2
        s += 1
    for a in MILLER_RABIN_BASES:
        x = pow(a, d, n)
        if x == 1 or x == n - 1:
            continue
        for _ in range(s - 1):
            x = x * x % n
            if x == n - 1:
                break
        else:
            return False
    return True


# Ship this module's code with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(BooleanType())
def _miller_rabin(values: pd.Series) -> pd.Series:
    return pd.Series([_is_prime_int(int(v)) for v in values], dtype=bool)


def is_prime(n: Column) -> Column:
    """Exact primality of a 64-bit integer column: nothing below 2 is prime.

    Small values use trial division in the JVM; larger ones go, in Arrow batches, to a
    deterministic Miller-Rabin test. In their place other rows send 0: a batch with nulls would
    reach pandas as floating point, which rounds integers above 2**53.
    """
    small = ~F.exists(
        F.sequence(F.lit(2).cast("bigint"), F.floor(F.sqrt(n.cast("double"))).cast("bigint")),
        lambda d: n % d == 0,
    )
    large = _miller_rabin(F.when(n >= SMALL_PRIME_LIMIT, n).otherwise(F.lit(0).cast("bigint")))
    return (
        F.when(n.isNull(), F.lit(None).cast("boolean"))
        .when(n < 2, F.lit(False))
        .when(n < 4, F.lit(True))
        .when(n < SMALL_PRIME_LIMIT, small)
        .otherwise(large)
    )

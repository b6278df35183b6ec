"""Quality rules: plain limits on word statistics, then robust multivariate outliers.

Four transformed statistics describe a document. For every language and source the minimum
covariance determinant (MCD) estimator finds the centre and covariance of the most concentrated
three quarters of the documents, so junk cannot hide itself by widening the spread. Documents far
from the centre by Mahalanobis distance are rejected. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.session import shared_dir

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Sources with fewer documents in a language are judged together; if these are still fewer, not at all.
MIN_GROUP = 100
# Groups up to this number are sent to all tasks, so that a source with very many documents is not one task.
SMALL_TABLE_ROWS = 10_000
CORE_SHARE = 0.75
STEPS = 3
# For 4 statistics: the 0.9999 quantile of chi-square, and what the covariance of a normal
# distribution's innermost three quarters has to be multiplied by to give the whole covariance.
MAX_SQUARED_DISTANCE = 23.51
CORE_CORRECTION = 1.485

# Spread that is always allowed, so that a statistic that is nearly constant in a source does not
# make a single symbol or repeated line an outlier. The order is that of the vector.
FLOORS = {"word_length": 0.03, "symbol_rate": 0.2, "repeated_line_rate": 0.35, "repeated_word_share": 0.08}
N = len(FLOORS)
CELLS = [(i, j) for i in range(N) for j in range(i + 1)]

_SPACE = r"[\x20\x09-\x0D]"
_NOT_SPACE = r"[^\x20\x09-\x0D]"


def with_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    Words are runs of anything but ASCII white space. A line repeats if it has a word and equals an
    earlier line. Words repeat if they are part of three consecutive words that the document has more
    than once; these are compared by 64-bit hashes. A null text has no words. Columns of these names
    are replaced.
    """
    words = F.array_remove(F.split(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), _SPACE, " "), " "), "")
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda line: line.rlike(_NOT_SPACE))
    split = documents.withColumns({"_words": words, "_lines": lines})
    following = F.transform(
        "_words", lambda w, i: F.struct(F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"), i.alias("i"))
    )
    counted = split.withColumns(
        {
            "n_words": F.size("_words").cast("bigint"),
            "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
            "n_symbols": F.coalesce(F.regexp_count(F.col(text), F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("bigint"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
            "_triples": F.sort_array(F.slice(following, F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0)))),
        }
    )
    repeated = F.transform(
        "_triples",
        lambda t, k: F.when(
            (t["h"] == F.get("_triples", k - 1)["h"]) | (t["h"] == F.get("_triples", k + 1)["h"]), t["i"]
        ),
    )
    covered = F.transform("_starts", lambda s, k: F.least(F.lit(3), F.coalesce(F.get("_starts", k + 1) - s, F.lit(3))))
    total = F.aggregate("_covered", F.lit(0), lambda n, c: n + c).cast("bigint")
    out = (
        counted.withColumn("_starts", F.sort_array(F.array_compact(repeated)))
        .withColumn("_covered", covered)
        .withColumn("n_repeat_words", total)
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return out.withColumn("base_failed", failed).drop("_words", "_lines", "_triples", "_starts", "_covered")


def _vector() -> list[Column]:
    n, chars = F.col("n_words"), F.col("word_chars")
    return [
        F.log((chars + 1) / (n + 1)),
        F.log(1 + 100 * F.col("n_symbols") / (chars + 1)),
        F.log(1 + 100 * F.col("n_dup_lines") / (n + 1)),
        F.col("n_repeat_words") / (n + 1),
    ]


def _squared_distance(vector: list[Column]) -> Column:
    """From the group's centre, by forward substitution with the Cholesky factor of its covariance."""
    solved: list[Column] = []
    for i in range(N):
        rest = reduce(lambda a, j: a - F.col(f"l{i}{j}") * solved[j], range(i), vector[i] - F.col(f"m{i}"))
        solved.append(rest / F.col(f"l{i}{i}"))
    return reduce(lambda a, b: a + b, [z * z for z in solved])


def _with_factor(moments: DataFrame) -> DataFrame:
    """Replace covariances ``c<i><j>`` by the Cholesky factor ``l<i><j>`` of covariance plus floors."""
    floors = list(FLOORS.values())
    for i, j in CELLS:
        value = F.col(f"c{i}{j}") + (floors[i] ** 2 if i == j else 0.0)
        value = reduce(lambda a, k: a - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), value)
        # The floors keep the diagonal above zero; rounding may not.
        value = F.sqrt(F.greatest(value, F.lit(1e-9))) if i == j else value / F.col(f"l{j}{j}")
        moments = moments.withColumn(f"l{i}{j}", value)
    return moments.drop(*[f"c{i}{j}" for i, j in CELLS])


def _keys(df: DataFrame) -> DataFrame:
    return df.withColumns({"_lang": F.coalesce("lang", F.lit("")), "_source": F.coalesce("source", F.lit(""))})


def _by_group(table: DataFrame) -> DataFrame:
    """``table``, which is checkpointed and has a row for each group, to be broadcast if it is small."""
    return F.broadcast(table) if table.count() <= SMALL_TABLE_ROWS else table


def fit_outlier_limits(statistics: DataFrame) -> DataFrame:
    """Centre and covariance factor of the typical documents of each language and source.

    ``statistics`` has lang, source and the columns of ``with_statistics``; it is read about
    2 * STEPS times, so pass a stored table. Documents that fail the plain limits take no part. The
    core starts from medians and quartiles and is then refined by concentration steps: keep the three
    quarters of a group nearest to its centre, and estimate centre and covariance from these. Sources with
    fewer than ``MIN_GROUP`` documents are pooled by language; where the pool is too small as well, the
    limits come from the whole language, and for a small language from all documents.
    """
    shared_dir(statistics.sparkSession)
    own = _keys(statistics.where(~F.col("base_failed")))
    counts = own.groupBy("_lang", "_source").agg(F.count(F.lit(1)).alias("_n"))
    group = lambda lang, pool: F.struct(lang.alias("lang"), pool.alias("pool"))
    pool = F.when(F.col("_n") >= MIN_GROUP, F.concat(F.lit("="), F.col("_source"))).otherwise("rest")
    own_group, language, everything = group(F.col("_lang"), pool), group(F.col("_lang"), F.lit("all")), group(F.lit(""), F.lit("every language"))
    sized = counts.withColumn("_own", own_group)
    pool_sizes = sized.groupBy("_own").agg(F.sum("_n").alias("_in_pool"))
    language_sizes = counts.groupBy("_lang").agg(F.sum("_n").alias("_in_language"))
    judged_by = F.when(F.col("_in_pool") >= MIN_GROUP, F.col("_own")).when(F.col("_in_language") >= MIN_GROUP, language).otherwise(everything)
    pools = sized.join(pool_sizes, "_own").join(language_sizes, "_lang").select("_lang", "_source", "_own", judged_by.alias("_group")).checkpoint()
    # Documents take part in every group they belong to that is to judge some source.
    parts = pools.select("_lang", "_source", F.explode(F.array("_own", language, everything)).alias("_group")).join(
        pools.select("_group").distinct(), "_group"
    ).checkpoint()
    parts = _by_group(parts)

    vectors = own.select("_lang", "_source", *[v.alias(f"v{i}") for i, v in enumerate(_vector())])
    vector = [F.col(f"v{i}") for i in range(N)]
    pooled = vectors.join(parts, ["_lang", "_source"]).select("_group", *vector)
    quartiles = pooled.groupBy("_group").agg(
        F.count(F.lit(1)).alias("n"), *[F.percentile_approx(v, [0.25, 0.5, 0.75]).alias(f"q{i}") for i, v in enumerate(vector)]
    )
    spread = lambda i: F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2)
    model = _with_factor(
        quartiles.where(F.col("n") >= MIN_GROUP).select(
            "_group",
            *[F.col(f"q{i}")[1].alias(f"m{i}") for i in range(N)],
            *[(spread(i) if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i, j in CELLS],
        )
    ).checkpoint()
    # Every table of limits below has the groups of this one.
    side = F.broadcast if model.count() <= SMALL_TABLE_ROWS else lambda table: table
    for _ in range(STEPS):
        near = pooled.join(side(model), "_group").select("_group", *vector, _squared_distance(vector).alias("d"))
        limits = near.groupBy("_group").agg(F.percentile_approx("d", CORE_SHARE, F.lit(1000)).alias("limit"))
        moments = near.join(side(limits), "_group").where("d <= limit").groupBy("_group").agg(
            *[F.avg(v).alias(f"m{i}") for i, v in enumerate(vector)],
            *[(F.covar_pop(vector[i], vector[j]) * CORE_CORRECTION).alias(f"c{i}{j}") for i, j in CELLS],
        )
        model = _with_factor(moments).checkpoint()
    return pools.join(model, "_group").drop("_group", "_own").checkpoint()


def judge_quality(statistics: DataFrame, limits: DataFrame) -> DataFrame:
    """Add squared_distance and kept: false for documents that fail the plain limits or are outliers.

    ``statistics`` has to be a stored table, as for ``fit_outlier_limits``: planning the distances on
    top of the text expressions takes very long. With fewer than ``MIN_GROUP`` documents in all there are no distances, and those that
    pass the plain limits are kept.
    """
    joined = _keys(statistics).join(_by_group(limits), ["_lang", "_source"], "left")
    judged = joined.withColumn("squared_distance", _squared_distance(_vector()))
    typical = F.coalesce(F.col("squared_distance") <= MAX_SQUARED_DISTANCE, F.lit(True))
    parts = [f"m{i}" for i in range(N)] + [f"l{i}{j}" for i, j in CELLS]
    return judged.withColumn("kept", ~F.col("base_failed") & typical).drop("_lang", "_source", *parts)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics and the verdict of every document."""
    shared_dir(spark)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang", "source", "text")
    statistics = with_statistics(documents).drop("text").checkpoint()
    return judge_quality(statistics, fit_outlier_limits(statistics)).drop("lang", "source")

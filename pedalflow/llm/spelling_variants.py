"""Grouping the spelling variants of a corpus's words.

Two words are near if one character inserted, deleted or replaced turns one into the other. They are
found by permuterm rotations: a word is marked with a terminator and rotated so that each character in
turn comes last. Without that last character the rotation is a prefix which the word shares with every
word that differs from it in this one place only, and which is a whole rotation of the word that lacks
the character. In the sorted rotations such words therefore lie side by side, in a group that holds at
most one word for each letter of the alphabet, and the one that lacks it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.session import run_folder

NO_LETTERS = r"[^A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TERMINATOR = "$"
MIN_LENGTH = 5
MIN_COUNT = 3
DAMAGED_ONE_IN = 97
LONG_WORD = 512  # characters; from here on rotating a word costs more than checking first that it can have a near one


def with_slips(run: Column, doc_id: Column, one_in: int = DAMAGED_ONE_IN) -> Column:
    """``run`` without one of its characters in about one of ``one_in`` cases, as the hash of both decides.

    It gives the corpus slips that are the same in every run. A missing doc_id counts as empty.
    """
    chance = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), run).cast("binary"))
    place = F.pmod(chance, F.char_length(run)).cast("int")
    slipped = F.concat(F.substring(run, F.lit(1), place), F.substring(run, place + 2, F.char_length(run)))
    return F.when(chance % one_in == 0, slipped).otherwise(run)


def count_words(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Words of at least 5 characters that occur at least 3 times, with their number ``n``.

    Words are runs of Latin letters, A-Z in lower case; a null text has none.
    """
    runs = documents.select(F.col(key).alias("key"), F.explode(F.split(text, NO_LETTERS)).alias("run")).where("run != ''")
    words = runs.select(with_slips(F.translate("run", UPPER, LOWER), F.col("key")).alias("word"))
    return words.where(F.char_length("word") >= MIN_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_COUNT)


def without_lone_long_words(words: DataFrame) -> DataFrame:
    """``words`` less the long ones that share neither their beginning nor their end with another.

    Two long words that differ in one place are equal before it or behind it, so only words without near
    ones go. Strings of letters such as genomes would otherwise be rotated thousands of times.
    """
    size, half = F.char_length("word"), LONG_WORD // 2 - 1
    ends = F.array(F.xxhash64(F.lit("first"), F.substring("word", 1, half)), F.xxhash64(F.lit("last"), F.substring("word", -half, half)))
    long = words.where(size >= LONG_WORD).select("word", "n", F.explode(ends).alias("end"))
    shared = long.groupBy("end").agg(F.count(F.lit(1)).alias("words")).where("words > 1").select("end")
    return words.where(size < LONG_WORD).unionByName(long.join(shared, "end", "left_semi").select("word", "n").distinct())


def rotations(words: DataFrame) -> DataFrame:
    """Each word once for each of its characters, and whole rotations: (prefix, word, n, lacks, indel).

    ``prefix`` is the rotation without its last character, or all of it where the word ``lacks`` one. Of
    equal characters in a row only the first may stand for an ``indel``, as all give the same word. A long
    prefix is replaced by its digest.
    """
    size = F.char_length("word")
    placed = words.select("word", "n", F.explode(F.sequence(F.lit(1), size + 1)).alias("at"))
    around = lambda after: F.concat(F.substring("word", after, size), F.lit(TERMINATOR), F.substring("word", F.lit(1), F.col("at") - 1))
    own, before = (F.substring("word", F.col("at") - back, F.lit(1)) for back in (0, 1))
    skipping = F.struct(around(F.col("at") + 1).alias("prefix"), F.lit(False).alias("lacks"), ((F.col("at") == 1) | (own != before)).alias("indel"))
    whole = F.struct(around(F.col("at")).alias("prefix"), F.lit(True).alias("lacks"), F.lit(True).alias("indel"))
    forms = F.when(F.col("at") <= size, F.array(skipping, whole)).otherwise(F.array(whole))
    short = F.when(F.char_length("prefix") > 64, F.sha2("prefix", 256)).otherwise(F.col("prefix"))
    return placed.select("word", "n", F.inline(forms)).withColumn("prefix", short)


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near ones their number and the most frequent of them: word, n_near, near.

    ``near`` is a struct (less, word): minus the frequency, so that the least struct is the most frequent
    word, and of equally frequent ones the first in code-point order.
    """
    member = F.struct((-F.col("n")).alias("less"), "word", "lacks", "indel")
    groups = rotations(without_lone_long_words(words)).groupBy("prefix").agg(F.sort_array(F.collect_list(member)).alias("members")).where(F.size("members") > 1)
    others = F.filter("members", lambda m: (m["word"] != F.col("own.word")) & ((~m["lacks"] & ~F.col("own.lacks")) | (m["indel"] & F.col("own.indel"))))
    found = groups.select("members", F.explode("members").alias("own")).select("own.word", others.alias("others")).where(F.size("others") > 0)
    first = F.struct(F.col("others")[0]["less"].alias("less"), F.col("others")[0]["word"].alias("word"))
    return found.groupBy("word").agg(F.sum(F.size("others")).alias("n_near"), F.min(first).alias("near"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """The end of the chain that starts at each word: (word, form) becomes (word, root).

    Each turn doubles the number of links followed. As a form is at least twice as frequent as its word,
    chains are short and have no cycles.
    """
    spark, folder = forms.sparkSession, run_folder(forms.sparkSession, "spelling-variants")
    forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).write.parquet(f"{folder}/turn-0")
    turn, links = 0, spark.read.parquet(f"{folder}/turn-0")
    while not links.where("moved").isEmpty():
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = links.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        turn += 1
        step.write.parquet(f"{folder}/turn-{turn}")
        links = spark.read.parquet(f"{folder}/turn-{turn}")
    return links.select("word", "root")


def group_variants(words: DataFrame) -> DataFrame:
    """The form that each word is a variant of, and the root of its group.

    ``words`` holds distinct words and their numbers: (word, n). A word's form is the most frequent near
    word, if that is at least twice as frequent; the root is the last form that is reached from it.
    Returns word, form, root, n, n_near, form_n; form and form_n are null where there is none.
    """
    stored = f"{run_folder(words.sparkSession, 'spelling-variants')}/words"
    has_form = -F.col("near.less") >= 2 * F.col("n")
    judged = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("near.word")).alias("form"), F.when(has_form, -F.col("near.less")).alias("form_n"),
    )
    judged.write.parquet(stored)
    judged = words.sparkSession.read.parquet(stored)
    roots = follow_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    words = count_words(spark.read.parquet(f"{data_dir}/documents.parquet"))
    stored = f"{run_folder(spark, 'spelling-variants')}/counts"
    words.write.parquet(stored)
    return group_variants(spark.read.parquet(stored))

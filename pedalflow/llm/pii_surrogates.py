"""Replacing personal data by surrogates of the same kind, script and format.

E-mail and IP addresses, phone and card numbers, secrets and titled names are found by patterns. A
name found after a title is replaced in its whole document, each part by a surrogate of its own, so
that 'Mrs. Anna Smith', 'Anna Smith' and 'Mrs. Smith' still are one person.
Each one is replaced, character by character, under a keyed digest: digits by digits, vowels by
vowels and consonants by consonants of the same script and case. One value has one surrogate in the
whole corpus, however it is punctuated, and two values never share one: surrogates that meet are
drawn anew. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.session import shared_dir

# Titles that announce a name. They stay in the text and keep the surrogate's gender right.
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Señor|Señora|Sr|Sra|Monsieur|Madame|Mme|г-н|г-жа"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# Repeated groups are possessive: Java's matcher would otherwise go one call deeper for each letter.
_PART = r"\p{Lu}(?:\p{L}|['’](?=\p{Lu})){1,63}+(?!\p{L})"
_NAME = rf"{_PART}(?:-{_PART})*+"
_START = r"(?<![\p{L}\d])"
TITLED = rf"{_START}(?:(?:{TITLES})\.? ){{1,8}}+({_NAME}(?: {_NAME})?)"
PATTERNS = (
    r"[\p{L}\d._%+-]{1,64}@[\p{L}\d-]{1,63}+(?:\.[\p{L}\d-]{1,63}+){1,126}+",  # e-mail address
    rf"(?<!\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",  # IP address
    r"[0-9a-fA-F]{32,1024}+(?![\p{L}\d])",  # digest or hexadecimal secret
    r"(?:AKIA|ASIA)[A-Z0-9]{16}(?![\p{L}\d])",  # access key id
    r"(?:AKIA|ASIA|gh[opsu]_|sk-|xox[bp]-)(?=[\p{L}_-]{0,512}+\d)[\p{L}\d_-]{16,512}+(?![\p{L}\d_-])",  # access key
    r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)",  # international phone number
    r"\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)",  # national phone number
    r"\d(?:[ -]?\d){12,18}(?!\d)",  # card number
    r"(?<!-)\d{3}-\d{2}-\d{4}(?![\d-])",  # social security number
)

# Letters that stand in for each other: vowels, consonants and accented letters of one script.
ALPHABETS = (
    "0123456789", "aeiou", "bcdfghklmnprstvw", "jqxyz", "áéíóú", "àèìòù", "âêîôû", "äöü", "ąęėįų", "ćłńśźżčšžřňďťľ", "ãõåøæœëïÿñçßğşı",
    "αεηιουω", "άέήίόύώ", "βγδζθκλμνξπρσςτφχψ", "аеиоуыэюяёіїє", "бвгдджзйклмнпрстфхцчшщъьґ",
)
OTHER_LETTERS = "bcdfghklmnprstvwaeiou"  # for a letter of none of them, so that no letter stays by chance
HEX_LETTERS = "abcdef"
NAME_VALUE = r"^[\p{L}'’]++$"
# Draws after which the surrogates of a format count as used up: further ones are longer, a name by letters.
DRAWS_IN_FORMAT = 12


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def canonical(value: Column) -> Column:
    """What identifies a value: numbers without punctuation, all in lower case."""
    number = value.rlike(r"^[+(]?\d[\d() .-]*$") & ~value.rlike(r"^\d+\.\d+\.\d+\.\d+$")
    return F.when(number, F.regexp_replace(value, r"[^\d+]", "")).otherwise(F.lower(value))


def _luhn(digits: Column) -> Column:
    """The checksum of card numbers, from the right: every other digit doubled, its own digits added."""
    doubled = F.lit("0246813579")
    values = F.transform(
        F.sequence(F.lit(1), F.length(digits)),
        lambda i: F.when(
            (F.length(digits) - i) % 2 == 1, F.substring(doubled, F.substring(digits, i, F.lit(1)).cast("int") + 1, F.lit(1))
        ).otherwise(F.substring(digits, i, F.lit(1))).cast("int"),
    )
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def _draw(value: Column, attempt: Column, key: str) -> Column:
    """A surrogate for a canonical value, itself canonical and of the same length."""

    def drawn(seed: Column) -> Column:
        pick = lambda i, n: F.pmod(F.xxhash64(seed, i), F.lit(n)).cast("int")
        hexadecimal = value.rlike("^[0-9a-f]{32,}$")
        is_name = value.rlike(NAME_VALUE)
        # Kept: country codes, top-level domains, and the last letter of a name, which often tells its gender.
        kept_start = F.when(value.rlike(r"^\+[17]"), 2).when(value.startswith("+"), 3).otherwise(0)
        kept_end = F.when(value.contains("@"), F.length(F.substring_index(value, ".", -1))).otherwise(0)

        def replace(i: Column) -> Column:
            c = F.substring(value, i, F.lit(1))
            ends_name = is_name & (i == F.length(value))
            out = F.when((i <= kept_start) | (i > F.length(value) - kept_end) | ends_name, c)
            out = out.when(hexadecimal & F.lit(HEX_LETTERS).contains(c), F.substring(F.lit(HEX_LETTERS), pick(i, 6) + 1, F.lit(1)))
            for letters in ALPHABETS:
                out = out.when(F.lit(letters).contains(c), F.substring(F.lit(letters), pick(i, len(letters)) + 1, F.lit(1)))
            return out.when(c.rlike(r"\p{L}"), F.substring(F.lit(OTHER_LETTERS), pick(i, len(OTHER_LETTERS)) + 1, F.lit(1))).otherwise(c)

        plain = F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), replace), "")
        body = lambda x: F.concat(F.substring(x, F.lit(1), F.length(x) - 1), F.lit("0"))
        card = _let(
            body(plain), lambda b: F.concat(F.substring(b, F.lit(1), F.length(b) - 1), F.pmod(_luhn(value) - _luhn(b), F.lit(10)).cast("string"))
        )

        def octet(o: Column, i: Column) -> Column:
            return (
                F.when(F.length(o) == 1, 1 + pick(i, 9)).when(F.length(o) == 2, 10 + pick(i, 90)).otherwise(100 + pick(i, 156))
            ).cast("string")

        return (
            F.when(value.rlike(r"^\d{13,19}$"), card)
            .when(value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), F.array_join(F.transform(F.split(value, r"\."), octet), "."))
            .otherwise(plain)
        )

    seed = F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), value), 256)
    digits = F.pmod(F.crc32(seed), F.lit(10**9)).cast("string")
    letters = F.concat(F.translate(digits, "0123456789", "aeioulnrst"), F.substring(value, -1, 1))
    more = F.when(attempt > DRAWS_IN_FORMAT, F.when(value.rlike(NAME_VALUE), letters).otherwise(digits)).otherwise("")
    return F.concat(_let(seed, drawn), more)


def _lay_out(value: Column, surrogate: Column) -> Column:
    """Give a canonical surrogate the punctuation and the capitals of the value it replaces."""
    number = value.rlike(r"^[+(\d]") & (F.length(canonical(value)) < F.length(value))

    def place(i: Column) -> Column:
        c = F.substring(value, i, F.lit(1))
        at = F.when(number, F.length(F.regexp_replace(F.substring(value, F.lit(1), i), r"[^\d+]", ""))).otherwise(i)
        new = F.substring(surrogate, at, F.lit(1))
        return F.when(number & ~c.rlike(r"[\d+]"), c).when(c != F.lower(c), F.upper(new)).otherwise(new)

    laid = F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), place), "")
    return F.concat(laid, F.substring(surrogate, F.length(canonical(value)) + 1, F.length(surrogate)))


def _names(text: Column) -> Column:
    """The parts of all names that follow a title, joined by |; null for texts without personal data.

    Texts without a digit, an @, a key's start or a title have none.
    """
    titles = TITLES.split("|")
    titled = reduce(lambda a, b: a | b, [text.contains(title) for title in titles])
    parts = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(TITLED), F.lit(1)), lambda name: F.split(name, "[ -]")))
    names = F.array_join(F.array_except(parts, F.array(*map(F.lit, titles))), "|")
    return F.when(titled, names).when(text.rlike("[0-9@]|AKIA|ASIA"), "")


def _personal(names: Column, whole: bool = False) -> Column:
    """The pattern of all personal data in a text with these ``names``, part by part or as ``whole`` names."""
    others = f"{_START}(?:{'|'.join(PATTERNS)}"
    part = F.concat(F.lit("(?:"), names, F.lit(")"))
    name = F.concat(part, F.lit("(?:[ -]"), part, F.lit("){0,16}+")) if whole else part
    return F.when(names == "", f"{others})").otherwise(F.concat(F.lit(f"{others}|"), name, F.lit(r"(?!\p{L}))")))


def redrawn_values(values: DataFrame, key: str) -> DataFrame:
    """The values whose first surrogate was taken, shows the value or is itself in the corpus: value, attempt.

    ``values`` has the distinct canonical values. Every value draws; of those that draw the same
    surrogate one keeps it, and the others draw again until no two are equal.
    """
    drawn = values.select("value", F.lit(0).alias("attempt")).checkpoint()
    while True:
        current = drawn.select("value", "attempt", _draw(F.col("value"), F.col("attempt"), key).alias("surrogate"))
        current = current.withColumn("shows", F.contains("surrogate", "value"))
        owners = current.groupBy("surrogate").agg(F.min(F.struct("attempt", "value"))["value"].alias("owner"), F.count(F.lit(1)).alias("n"))
        real = values.select(F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        lost = (
            current.join(owners.join(real, "surrogate", "left"), "surrogate")
            .where("shows OR real OR value != owner")
            .select("value", F.lit(True).alias("again"))
            .checkpoint()
        )
        if lost.isEmpty():
            return drawn.where("attempt > 0")
        drawn = drawn.join(lost, "value", "left").select(
            "value", (F.col("attempt") + F.when(F.col("again"), 1).otherwise(0)).alias("attempt")
        ).checkpoint()


def replace_personal_data(documents: DataFrame, text: str = "text", key: str | None = None) -> DataFrame:
    """``documents`` with surrogates in the column ``text`` and their number in n_replaced.

    Texts without personal data stay as they are; a null text stays null with none replaced. A column
    n_replaced is replaced. Names count once however many parts they have. A name that never follows a
    title in its document is not found, nor is a word of more than 64 letters or a hexadecimal number of
    more than 1024 digits.

    ``key`` decides which surrogates are drawn. Keep it secret: whoever has it can test a guess. Without
    one, a random key is used and forgotten, so that no later run gives the same surrogates.
    """
    key = key or secrets.token_hex(32)
    shared_dir(documents.sparkSession)
    column = F.col(text)
    found = documents.withColumn("_names", _names(column)).withColumn(
        "_found", F.coalesce(F.regexp_extract_all(column, _personal(F.col("_names")), F.lit(0)), F.array().cast("array<string>"))
    )
    matches = found.select(F.xxhash64(column).alias("_text"), F.explode("_found").alias("value"))
    values = matches.select(canonical(F.col("value")).alias("value")).distinct().checkpoint()
    redrawn = redrawn_values(values, key)
    attempt = lambda v: F.lit(0)
    if not redrawn.isEmpty():
        # A text's map may hold values of another text with the same hash; that does no harm.
        own = matches.withColumn("value", canonical(F.col("value"))).join(redrawn, "value")
        maps = own.groupBy("_text").agg(F.map_from_entries(F.collect_set(F.struct("value", "attempt"))).alias("_redrawn"))
        found = found.withColumn("_text", F.xxhash64(column)).join(maps, "_text", "left").drop("_text")
        attempt = lambda v: F.coalesce(F.try_element_at("_redrawn", v), F.lit(0))
    new = F.transform(
        "_found", lambda m: _lay_out(m, _let(canonical(m), lambda v: _draw(v, attempt(v), key)))
    )
    replaced = found.withColumn("_new", F.when(F.size("_found") > 0, new))
    between = F.split(column, _personal(F.col("_names")))
    joined = F.array_join(F.zip_with(between, F.col("_new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    whole = F.regexp_extract_all(column, _personal(F.col("_names"), whole=True), F.lit(0))
    n_replaced = F.size(F.when(F.col("_names") != "", whole).otherwise(F.col("_found")))
    return replaced.withColumns(
        {text: F.when(F.size("_found") > 0, joined).otherwise(column), "n_replaced": n_replaced.cast("bigint")}
    ).drop("_names", "_found", "_new", "_redrawn")


def surrogate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates for the personal data in its text."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(documents).select("doc_id", "text", "n_replaced")

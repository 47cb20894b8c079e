"""Replacing personal data by surrogates of the same kind.

E-mail addresses, phone, card, account and social security numbers, IP addresses,
access keys and titled names are found by one pattern. Each gets a surrogate computed from a secret key,
so the same person or number is replaced alike everywhere, however it is written
(coreference), and two different ones never by the same (distinctness): surrogates
that collide with each other or with real data are drawn again. A surrogate keeps
the format of what it replaces: its digits, letters, case and punctuation, the
gender of a title, and Latin or Cyrillic script. All work is Spark expressions,
joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientlens.session import stable

# Titles by gender, in Latin and Cyrillic script.
_FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|госпожа"
_MALE_TITLES = "Mr|Herr|Monsieur|Señor|Sr|Господин|господин"
_OTHER_TITLES = "Dr|Prof"
_TITLES = f"{_FEMALE_TITLES}|{_MALE_TITLES}|{_OTHER_TITLES}"

# What may stand in a word: ASCII word characters and everything beyond ASCII.
_WORD = r"\w\x80-\x{10ffff}"
_EMAIL = rf"[{_WORD}.%+-]++@[\p{{L}}\p{{N}}-]+(?:\.[\p{{L}}\p{{N}}-]+)*\.\p{{L}}{{2,}}"
_TOKEN = r"(?=[A-Za-z]*\d)(?=\d*[A-Za-z])[A-Za-z0-9]{32,}+(?![\p{L}\p{N}])"
# Keys of well-known services begin with the same letters, which stay.
_KEY_START = "AKIA|gh[oprsu]_|sk-"
_KEY = rf"(?:{_KEY_START})[A-Za-z0-9_-]{{16,}}+"
_ACCOUNT = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])"
_HEX = "[0-9A-Fa-f]{1,4}"
_LONG_ADDRESS = rf"(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![{_WORD}:])"
_ADDRESS = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\d]|\.\d)"
_PHONE = (
    r"(?<![\d+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    r"|(?<![\d(])\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\d.-])\d{3}[.-]\d{2,3}[.-]\d{4}(?![\d-])"
)
_CARD = r"(?<![\d.])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)|(?<![\d.])\d{13,19}(?!\d)"
# Looking at one character first spares most positions the alternatives.
_TITLED = rf"(?=[MFHSDPГг])(?<!\p{{L}})(?:{_TITLES})\.? \p{{Lu}}"
_NAME_END = r"\p{L}+(?:-\p{Lu}\p{L}+)*"
PERSONAL_DATA = (
    rf"(?=[\d+(])(?:{_ADDRESS}|{_CARD}|{_PHONE})|{_TITLED}{_NAME_END}(?: \p{{Lu}}{_NAME_END})?"
    rf"|(?<![{_WORD}.%+-])(?:{_EMAIL}|{_TOKEN}|{_KEY}|{_ACCOUNT}|{_LONG_ADDRESS})"
)
#: Every text with personal data matches this, and it is found much faster.
_HINT = rf"[\d@]|{_TITLED}"

# Given names by gender and script, and the syllables of family names.
_GIVEN = {
    ("female", "latin"): "Anna Clara Elena Emma Eva Irene Julia Laura Lea Maria Marta Nora Olivia Paula Sara Sofia",
    ("male", "latin"): "Adam Bruno David Felix Hugo Jonas Leo Lucas Marco Martin Noah Oscar Paul Simon Thomas Victor",
    ("female", "cyrillic"): "Алина Анна Вера Дарья Елена Ирина Мария Нина Ольга Полина Софья Татьяна",
    ("male", "cyrillic"): "Андрей Антон Борис Виктор Глеб Денис Иван Кирилл Максим Олег Павел Роман",
}
_FAMILY = {
    "latin": "bar cal den fer gar hol kan lin mar nor pel ras sol tan ver win",
    "cyrillic": "бар вол гор дан зор кал лин мар нов пол рас сол тар фед хол шар",
}
_MAX_ATTEMPTS = 40


def find_personal_data(text: Column) -> Column:
    """All personal data in a text, in order; an empty array for null."""
    finds = F.when(F.rlike(text, F.lit(_HINT)), F.regexp_extract_all(text, F.lit(PERSONAL_DATA), F.lit(0)))
    return F.coalesce(finds, F.array().cast("array<string>"))


def _kind(found: Column) -> Column:
    return (
        F.when(found.contains("@"), "email")
        .when(found.rlike(rf"^(?:{_FEMALE_TITLES})\.? "), "female")
        .when(found.rlike(rf"^(?:{_MALE_TITLES})\.? "), "male")
        .when(found.rlike(rf"^(?:{_OTHER_TITLES})\.? "), "person")
        .when(found.rlike(rf"^(?:{_ADDRESS})$"), "address")
        .when(found.rlike("[A-Za-z:]"), "token")
        .when(found.rlike(rf"^(?:{_CARD})$"), "card")
        .otherwise("phone")
    )


def _parts(found: Column) -> Column:
    """What is replaced as a unit: (kind, identity) of each; a name has its given and family name apart."""
    kind = _kind(found)
    words = F.split(F.regexp_replace(found, r"^\S+ ", ""), " ")

    def part(kind: Column, identity: Column) -> Column:
        return F.array(F.struct(kind.alias("kind"), identity.alias("identity")))

    family = part(F.lit("family"), F.lower(F.element_at(words, -1)))
    return (
        F.when(
            kind.isin("female", "male", "person"),
            F.when(F.size(words) > 1, F.concat(part(kind, F.lower(words[0])), family)).otherwise(family),
        )
        .when(kind.isin("email", "token", "address"), part(kind, F.lower(found)))
        .otherwise(part(kind, F.regexp_replace(found, r"\D", "")))
    )


def _draw(stream: Column, place: Column, below: int) -> Column:
    """Number under ``below`` from the two hexadecimal digits at ``place`` of a keyed hash."""
    pair = F.substring(stream, F.pmod(place, F.lit(63)).cast("int") * 2 + 1, F.lit(4))
    return F.conv(pair, 16, 10).cast("int") % below


def _disguise(identity: Column, stream: Column, letters: str = "abcdefghijklmnopqrstuvwxyz") -> Column:
    """Other digits for digits and other letters for letters; punctuation stays."""

    def change(c: Column, i: Column) -> Column:
        letter = F.substring(F.lit(letters), _draw(stream, i, len(letters)) + 1, F.lit(1))
        cyrillic = F.substring(F.lit("абвгдежзиклмнопрстуфхцчшэюя"), _draw(stream, i, 27) + 1, F.lit(1))
        return (
            F.when(c.rlike(r"\d"), _draw(stream, i, 10).cast("string"))
            .when(c.rlike(r"\p{IsCyrillic}"), cyrillic)
            .when(c.rlike(r"\p{L}"), letter)
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(identity, ""), change), "")


def _luhn(digits: Column) -> Column:
    """The Luhn sum of a card number modulo 10; 0 for valid numbers."""

    def term(c: Column, i: Column) -> Column:
        twice = c.cast("int") * 2
        return F.when(i % 2 == 0, c.cast("int")).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), term), F.lit(0), lambda a, x: a + x) % 10


def _surrogate(kind: Column, identity: Column, attempt: Column, key: str) -> Column:
    """The keyed candidate of one attempt; later attempts of names and addresses grow longer and so never run out."""
    stream = F.sha2(F.concat_ws("\u0000", F.lit(key), kind, identity, attempt.cast("string")), 512)
    cyrillic = identity.rlike(r"\p{IsCyrillic}")

    def pick(words: str, place: int) -> Column:
        names = words.split()
        return F.element_at(F.array(*[F.lit(w) for w in names]), _draw(stream, F.lit(place), len(names)) + 1)

    def given(gender: str) -> Column:
        def by_script(place: int) -> Column:
            return F.when(cyrillic, pick(_GIVEN[gender, "cyrillic"], place)).otherwise(
                pick(_GIVEN[gender, "latin"], place)
            )

        return F.concat(by_script(0), *[F.when(attempt >= i, syllable(i + 8)).otherwise("") for i in range(2, 12)])

    def syllable(place: int) -> Column:
        return F.when(cyrillic, pick(_FAMILY["cyrillic"], place)).otherwise(pick(_FAMILY["latin"], place))

    family = F.concat(syllable(0), syllable(1), syllable(2))
    for i in range(3, 8):
        family = F.concat(family, F.when(attempt >= i, syllable(i)).otherwise(""))
    local, domain = F.substring_index(identity, "@", 1), F.substring_index(identity, "@", -1)
    ending = F.concat(F.lit("."), F.substring_index(domain, ".", -1))
    hosts = F.substring(domain, F.lit(1), F.length(domain) - F.length(ending))
    longer = F.when(attempt >= 3, F.substring(stream, 100, 12)).otherwise("")
    email = F.concat(
        _disguise(local, stream), longer, F.lit("@"), _disguise(hosts, F.reverse(stream)), ending
    )
    octets = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (_draw(stream, i * 3, 254) + 1).cast("string"))
    digits = _disguise(identity, stream)
    base = F.concat(F.substring(digits, F.lit(1), F.length(digits) - 1), F.lit("0"))
    # the last digit makes the number as valid or invalid as the original
    last = (F.lit(20) - _luhn(base) + _luhn(identity)) % 10
    card = F.concat(F.substring(digits, F.lit(1), F.length(digits) - 1), last.cast("string"))
    phone = F.concat(F.substring(identity, 1, 1), F.substring(digits, F.lit(2), F.length(digits)))
    start = F.regexp_extract(identity, f"^(?i:{_KEY_START})", 0)
    secret = F.substring(identity, F.length(start) + 1, F.length(identity))
    hexadecimal = identity.rlike("^[0-9a-f:]+$")
    token = F.when(hexadecimal, _disguise(identity, stream, "abcdef")).otherwise(F.concat(start, _disguise(secret, stream)))
    return (
        F.when(kind == "email", email)
        .when(kind == "female", given("female"))
        .when(kind == "male", given("male"))
        .when(kind == "person", F.when(_draw(stream, F.lit(20), 2) == 0, given("female")).otherwise(given("male")))
        .when(kind == "family", F.initcap(family))
        .when(kind == "address", F.array_join(octets, "."))
        .when(kind == "card", card)
        .when(kind == "token", token)
        .otherwise(phone)
    )


def assign_surrogates(identities: DataFrame, key: str) -> DataFrame:
    """Add ``surrogate`` to distinct rows of (kind, identity), so that no two of a kind share one.

    A surrogate must not be an identity either, or it would name a real person.
    Of those that collide the first identity keeps its surrogate and the others
    draw again, until none is left.
    """
    rows = identities.select("kind", "identity")
    real = stable(rows.withColumn("lowered", F.col("identity")))
    settled, waiting = None, real.drop("lowered")
    for attempt in range(_MAX_ATTEMPTS):
        drawn = waiting.withColumn("surrogate", _surrogate(F.col("kind"), F.col("identity"), F.lit(attempt), key))
        drawn = drawn.withColumn("lowered", F.lower("surrogate"))
        first = drawn.groupBy("kind", "lowered").agg(F.min("identity").alias("identity"))
        taken = real.select("kind", "lowered")
        if settled is not None:
            taken = taken.unionByName(settled.select("kind", F.lower("surrogate").alias("lowered")))
        free = first.join(taken, ["kind", "lowered"], "left_anti").select("kind", "identity", F.lit(True).alias("free"))
        drawn = stable(drawn.drop("lowered").join(free, ["kind", "identity"], "left"))
        good = drawn.where("free").select("kind", "identity", "surrogate")
        settled = good if settled is None else settled.unionByName(good)
        waiting = drawn.where("free is null").select("kind", "identity")
        if waiting.isEmpty():
            return settled
    raise RuntimeError("a kind of personal data has more members than its format has surrogates")


def _in_format(found: Column, kind: Column, surrogates: Column) -> Column:
    """The surrogate written like ``found``: digits in the same grouping, letters in the same case."""
    only = surrogates[0]

    def place(c: Column, i: Column) -> Column:
        so_far = F.length(F.regexp_replace(F.substring(found, F.lit(1), i + 1), r"\D", ""))
        return F.when(c.rlike(r"\d"), F.substring(only, so_far, F.lit(1))).otherwise(c)

    def case(c: Column, i: Column) -> Column:
        return F.when(F.substring(found, i + 1, F.lit(1)).rlike(r"\p{Lu}"), F.upper(c)).otherwise(c)

    return (
        F.when(kind.isin("card", "phone"), F.array_join(F.transform(F.split(found, ""), place), ""))
        .when(kind.isin("email", "token"), F.array_join(F.transform(F.split(only, ""), case), ""))
        .when(kind == "address", only)
        .otherwise(F.concat_ws(" ", F.substring_index(found, " ", 1), F.array_join(surrogates, " ")))
    )


def replace_personal_data(docs: DataFrame, key: str, text: str = "text", output: str = "replaced") -> DataFrame:
    """All rows and columns of ``docs`` with ``text`` rewritten; ``output`` counts the replacements.

    A column named ``output`` is replaced. Null and empty texts stay as they are.
    Texts without any hint of personal data are passed on; the others are joined
    with the surrogates of their own finds, by a hash of the text, so copies of a
    text are searched alike and a frequent one is a single row on the joined side.
    """
    columns = [c for c in docs.columns if c != output]
    body = F.col(f"`{text}`")
    hinted = F.coalesce(F.rlike(body, F.lit(_HINT)), F.lit(False))
    finds = docs.where(hinted).select(
        F.sha2(body, 256).alias("of"), F.explode(F.array_distinct(find_personal_data(body))).alias("found")
    )
    finds = stable(finds.distinct())
    parts = finds.select("found").distinct().select(
        "found", _kind(F.col("found")).alias("type"), F.posexplode(_parts(F.col("found"))).alias("place", "part")
    )
    parts = stable(parts.select("found", "type", "place", "part.*"))
    named = assign_surrogates(parts.select("kind", "identity").distinct(), key)
    written = (
        parts.join(named, ["kind", "identity"])
        .groupBy("found", "type")
        .agg(F.array_sort(F.collect_list(F.struct("place", "surrogate"))).alias("parts"))
        .select("found", _in_format(F.col("found"), F.col("type"), F.col("parts.surrogate")).alias("surrogate"))
    )
    of_text = finds.join(written, "found").groupBy("of").agg(
        F.map_from_entries(F.collect_list(F.struct("found", "surrogate"))).alias("surrogates")
    )
    clean = docs.where(~hinted).select(*[F.col(f"`{c}`") for c in columns], F.lit(0).alias(output))
    rows = docs.where(hinted).select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), body.alias("body"), F.sha2(body, 256).alias("of")
    )
    rows = rows.join(of_text, "of", "left").withColumn("finds", find_personal_data(F.col("body")))
    between = F.split("body", PERSONAL_DATA, -1)
    instead = F.concat(F.transform("finds", lambda f: F.col("surrogates")[f]), F.array(F.lit("")))
    rewritten = F.when(F.size("finds") == 0, F.col("body")).otherwise(
        F.array_join(F.zip_with(between, instead, lambda a, b: F.concat(a, b)), "")
    )
    changed = rows.select(
        *[rewritten.alias(c) if c == text else F.col("doc")[c].alias(c) for c in columns],
        F.size("finds").alias(output),
    )
    return clean.unionByName(changed)

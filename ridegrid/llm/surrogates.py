"""Replace personal data with surrogates of the same kind, using Spark's own functions only.

Found are e-mail and IP addresses, phone, card, social-security and bank account
numbers, long hexadecimal secrets, and persons' names (after a title or as a known
given name with a surname, and from then on the surname alone). A surrogate depends on a secret key and on the entity
alone, whatever its format, so every mention of one entity gets the same
surrogate in its own format. Digits stay digits and letters letters, in their
case; card numbers keep their checksum's validity; names keep gender and script.

Each distinct entity is compared with all others once: two entities never share a
surrogate, and no surrogate is an entity that occurs in the texts. Given names are
the exception: each stands for another of its group, which may occur as well.
"""

from __future__ import annotations

import hmac

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.llm.corpus import kept, table

# Common given names by script and gender; a name is replaced by another of its group.
GIVEN_NAMES = {
    ("latin", "f"): (
        "Alice Amanda Amy Andrea Angela Anna Barbara Camille Carmen Carol Caroline Catherine Charlotte Christine Claudia Deborah Diana "
        "Donna Elena Elizabeth Emily Emma Hannah Helen Isabel Jane Jennifer Jessica Julia Juliette Karen Katharina Laura Linda Lisa Lucia "
        "Margaret Maria Marta Mary Michelle Nancy Nicole Olivia Patricia Rachel Rebecca Sabine Sandra Sarah Sophie Susan Teresa Victoria"
    ).split(),
    ("latin", "m"): (
        "Adam Alejandro Alexander Andrew Anthony Antoine Benjamin Brian Carlos Charles Christopher Daniel David Edward Eric Francisco "
        "George Hans Henry Jacques James Jason Javier John Jonathan Joseph Juan Kevin Klaus Luis Martin Matthew Matthias Michael Miguel "
        "Nicholas Patrick Paul Peter Philippe Pierre Richard Robert Samuel Simon Stefan Stephen Steven Thomas Timothy Walter William"
    ).split(),
    ("cyrillic", "f"): (
        "Алина Анастасия Анна Валентина Вера Галина Дарья Екатерина Елена Ирина Ксения Людмила Марина Мария Надежда Наталья Нина Ольга "
        "Светлана София Татьяна Юлия"
    ).split(),
    ("cyrillic", "m"): (
        "Александр Алексей Андрей Антон Борис Василий Виктор Владимир Григорий Дмитрий Евгений Иван Игорь Константин Максим Михаил "
        "Николай Олег Павел Пётр Сергей Юрий"
    ).split(),
}
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Mme Señor Señora".split()


def _either(words: list[str]) -> str:
    """A pattern for any of the words that rules out most texts by their first letter."""
    rest = {w[0]: [x[1:] for x in words if x[0] == w[0]] for w in words}
    return "|".join(f"{first}(?:{'|'.join(more)})" for first, more in rest.items())


_GIVEN = [n for names in GIVEN_NAMES.values() for n in names]
_NAMES = _either(_GIVEN)
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
# A part after an apostrophe or hyphen belongs to the name only with a capital: O'Brien, but Smith's.
_SURNAME = r"\p{Lu}(?:\p{L}|['’-]\p{Lu})*\p{Ll}(?!\p{L})"
KINDS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "secret": r"(?<![0-9A-Za-z])(?=[A-Fa-f]{0,40}[0-9])[0-9A-Fa-f]{32,128}(?![0-9A-Za-z])",
    "ip": rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\d)",
    "account": r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?\d{4}){3,7}(?: ?\d{1,3})?(?![0-9A-Za-z])",
    "card": r"(?<![\w-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-])",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)",
    "given": rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{_NAMES})(?= {_SURNAME})",
    "surname": rf"(?=\p{{Lu}})(?<=(?<!\p{{L}})(?:{_either(_GIVEN + TITLES)})\.? ){_SURNAME}",
}


def _any(*kinds: str) -> str:
    return "(?:" + "|".join(KINDS[k] for k in kinds) + ")"


# Names may follow an underscore, as in text set in italics.
NAME = r"(?=\p{Lu})" + _any("given", "surname")
# The kinds by how an entity begins, so that most places in a text are ruled out at once.
ENTITY = (
    r"(?:(?<!\w)(?:(?=\w)" + _any("email", "secret")
    + r"|(?=[\d+(])" + _any("ip", "card", "social", "phone")
    + r"|(?=\p{Lu})" + _any("account") + ")|" + NAME + ")"
)

# After this many attempts short numbers gain digits, since those of their length may be used up.
CROWDED = 8

_ONSETS, _VOWELS = "b d f g k l m n p r s t v z".split(), "a e i o u".split()
_ONSETS_CYRILLIC, _VOWELS_CYRILLIC = "б в г д з к л м н п р с т".split(), "а е и о у".split()


def kind_of(entity: Column) -> Column:
    """The kind of a found entity; the shapes of the kinds exclude each other."""
    found = F.when(entity.contains("@"), "email")
    for kind in ("secret", "ip", "account", "card", "social", "phone"):
        found = found.when(entity.rlike(f"^(?:{KINDS[kind]})$"), kind)
    return found.when(entity.isin(_GIVEN), "given").otherwise("surname")


def standard(kind: Column, entity: Column) -> Column:
    """One form for all formats of an entity: what its surrogate depends on."""
    plain = F.lower(F.regexp_replace(entity, r"[ ().+-]", ""))
    return (
        F.when(kind.isin("email", "ip", "surname", "given"), F.lower(entity))
        .when(kind == "phone", F.right(plain, F.lit(10)))
        .otherwise(plain)
    )


def _draw(key: str, *parts: Column) -> Column:
    """A keyed random number for the given values."""
    text = F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts))
    return F.conv(F.substring(F.sha2(text, 256), 1, 12), 16, 10).cast("long")


def _pick(values: list[str], number: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), (number % len(values)).cast("int"))


def _luhn(digits: Column) -> Column:
    """The checksum of a card number, 0 to 9; it is 0 for valid numbers."""
    each = F.transform(
        F.split(F.reverse(digits), ""),
        lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise((c.cast("int") * 2) % 10 + F.floor(c.cast("int") / 5)),
    )
    return F.aggregate(each, F.lit(0).cast("long"), lambda total, x: total + x) % 10


def _same_shape(text: Column, draw, letters: int = 26) -> Column:
    """Digits for digits and letters for letters; ``draw`` gets a character's place among them, from the end."""

    def one(char: Column, i: Column) -> Column:
        after = F.length(F.regexp_replace(F.substring(text, i + 2, F.length(text)), r"[^0-9A-Za-z]", ""))
        letter = F.chr(F.lit(97) + draw(after) % letters)
        return (
            F.when(char.rlike("[0-9]"), (draw(after) % 10).cast("string"))
            .when(char.rlike("[a-z]"), letter)
            .when(char.rlike("[A-Z]"), F.upper(letter))
            .otherwise(char)
        )

    return F.array_join(F.transform(F.split(text, ""), one), "")


def surrogate(key: str, kind: Column, entity: Column, attempt: Column) -> Column:
    """The surrogate of an entity in the entity's own format."""
    same = standard(kind, entity)

    def draw(place: Column) -> Column:
        return _draw(key, kind, same, attempt, place)

    local, host = F.substring_index(entity, "@", 1), F.lower(F.substring_index(entity, "@", -1))
    ending = F.substring_index(host, ".", -1)
    site = _same_shape(F.lit("abcdefgh"), lambda place: _draw(key, host, attempt, place))
    address = F.concat(_same_shape(local, draw), F.lit("@"), site, F.lit(".example."), F.when(ending.isin("com", "net", "org"), ending).otherwise("com"))

    def more(n: Column, part) -> Column:
        """``n`` further parts, so that a crowded kind never runs out of surrogates."""
        return F.array_join(F.transform(F.array_repeat(F.lit(0), n.cast("int")), lambda _, i: part(i + 100)), "")

    octets = F.transform(F.split(entity, r"\."), lambda _, i: (draw(i) % 254 + 1).cast("string"))

    shaped = _same_shape(entity, draw)
    digits = F.regexp_replace(shaped, r"\D", "")
    last = (F.right(digits, F.lit(1)).cast("int") + _luhn(F.regexp_replace(entity, r"\D", "")) - _luhn(digits) + 10) % 10
    card = F.concat(F.substring(shaped, F.lit(1), F.length(shaped) - 1), last.cast("string"))
    country = F.length(F.regexp_replace(entity, r"\D", "")) - 10
    prefix = F.when(country > 0, F.regexp_extract(entity, r"^\+\d{1,3}(?=\D)", 0)).otherwise("")
    phone = F.concat(prefix, F.substring(shaped, F.length(prefix) + 1, F.length(shaped)), more(F.floor(attempt / CROWDED), lambda i: (draw(i) % 10).cast("string")))

    def syllables(onsets: list[str], vowels: list[str]) -> Column:
        first = (_pick(x, draw(F.lit(i))) for i, x in enumerate([onsets, vowels] * 3))
        return F.concat(*first, more(attempt, lambda i: F.concat(_pick(onsets, draw(i)), _pick(vowels, draw(i + 1000)))))

    cyrillic = F.concat(syllables(_ONSETS_CYRILLIC, _VOWELS_CYRILLIC), F.when(entity.rlike("[ая]$"), "нова").otherwise("нов"))
    surname = F.initcap(F.when(entity.rlike(r"\p{IsCyrillic}"), cyrillic).otherwise(F.concat(syllables(_ONSETS, _VOWELS), _pick(_ONSETS, draw(F.lit(6))))))

    given = F.create_map(*[F.lit(x) for pair in _given_surrogates(key).items() for x in pair])
    return (
        F.when(kind == "email", F.when(entity == F.upper(entity), F.upper(address)).otherwise(address))
        .when(kind == "ip", F.array_join(octets, "."))
        .when(kind == "secret", _same_shape(entity, draw, letters=6))
        .when(kind == "card", card)
        .when(kind == "phone", phone)
        .when(kind == "account", F.concat(F.left(entity, F.lit(2)), F.substring(shaped, F.lit(3), F.length(shaped))))
        .when(kind == "given", given[entity])
        .when(kind == "surname", surname)
        .otherwise(shaped)
    )


def _given_surrogates(key: str) -> dict[str, str]:
    """Each given name's successor in a keyed order of its group: one to one, and never itself."""
    out = {}
    for names in GIVEN_NAMES.values():
        ordered = sorted(names, key=lambda n: hmac.digest(key.encode(), n.encode(), "sha256"))
        out |= dict(zip(ordered, ordered[1:] + ordered[:1], strict=True))
    return out


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(entity, kind, surrogate) for a table of distinct entities, without collisions.

    Where two entities draw the same surrogate, or one draws an entity of the
    texts, all but the first draw again until every surrogate is free. Names grow
    with each attempt and short numbers after some, so there is always room.
    """
    kind, entity = F.col("kind"), F.col("entity")
    forms = kept(entities.select("entity", kind_of(entity).alias("kind")).select("entity", "kind", standard(kind, entity).alias("same")), "entities")
    drawn = forms.groupBy("kind", "same").agg(F.min("entity").alias("entity"), F.lit(0).alias("attempt"))
    taken = drawn.select("kind", F.col("same").alias("value"), F.lit(True).alias("taken"))
    while True:
        value = standard(kind, surrogate(key, kind, entity, F.col("attempt")))
        rank = F.row_number().over(Window.partitionBy("kind", "value").orderBy("attempt", "same"))
        checked = drawn.withColumn("value", value).join(taken, ["kind", "value"], "left").withColumn("rank", rank)
        again = (kind != "given") & ((F.col("rank") > 1) | F.col("taken").isNotNull())
        drawn = kept(checked.select("kind", "same", "entity", "attempt", again.alias("again")), "surrogates")
        if drawn.where("again").isEmpty():
            break
        drawn = drawn.select("kind", "same", "entity", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))
    found = forms.join(drawn.select("kind", "same", "attempt"), ["kind", "same"])
    return found.select("entity", "kind", surrogate(key, kind, entity, F.col("attempt")).alias("surrogate"))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with the personal data in their texts replaced; all other columns stay.

    A surname that a text gives in full once is replaced wherever it stands alone in
    that text. ``count_col`` adds the number of replacements, those lone surnames not
    counted. Null and empty texts, and texts without personal data, stay as they are
    and are never shuffled.
    """
    text = F.col(text_col)
    # Without a digit or an @ there can only be names, which are quicker to find.
    found = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(ENTITY), 0)).otherwise(F.regexp_extract_all(text, F.lit(NAME), 0))
    found = F.coalesce(found, F.array().cast("array<string>"))
    result = ["row.*"] if count_col is None else ["row.*", F.size("found").alias(count_col)]
    given = docs.select(F.struct("*").alias("row"), found.alias("found"))
    clean = given.where(F.size("found") == 0).select(*result)
    personal = kept(given.where(F.size("found") > 0), "personal-texts")

    list_key = F.sha2(F.array_join("found", "\n"), 256)
    mentions = personal.select("found").distinct().select(list_key.alias("key"), F.posexplode("found").alias("pos", "entity"))
    surrogates = kept(distinct_surrogates(mentions.select("entity").distinct(), key), "surrogate-table")
    surname = F.when(F.col("kind") == "surname", F.struct("entity", "surrogate"))
    placed = mentions.join(surrogates, "entity").groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("pos", "surrogate"))).alias("new"), F.collect_set(surname).alias("surnames")
    )

    def without_surnames(gap: Column) -> Column:
        def one(rest: Column, name: Column) -> Column:
            alone = F.concat(F.lit(r"(?<!\p{L})"), name["entity"], F.lit(r"(?!\p{L})"))
            return F.when(rest.contains(name["entity"]), F.regexp_replace(rest, alone, name["surrogate"])).otherwise(rest)

        return F.aggregate("surnames", gap, one)

    gaps = F.split(F.col("row")[text_col], ENTITY, -1)
    new = F.transform(gaps, lambda gap, i: F.concat(without_surnames(gap), F.coalesce(F.get(F.col("new.surrogate"), i), F.lit(""))))
    texts = personal.withColumn("key", list_key).join(placed, "key")
    changed = texts.withColumn("row", F.col("row").withField(text_col, F.array_join(new, ""))).select(*result)
    return clean.unionByName(changed)


def documents_without_personal_data(spark: SparkSession, folder: str, key: str = "ridegrid") -> DataFrame:
    """All documents with surrogates for their personal data. Give a secret ``key`` for texts that leave the house."""
    return replace_personal_data(table(spark, folder, "documents"), key, count_col="n_replaced")

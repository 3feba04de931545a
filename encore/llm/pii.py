"""Personal data replaced by consistent, plausible surrogates.

One pattern finds e-mail addresses, IP addresses, payment-card and phone numbers,
and names after a form of address. Mentions of one entity may differ: numbers in
their format, addresses in case, names in the form of address, and a family name
alone stands for the full name in the same document. Each distinct entity of the
corpus gets one surrogate, drawn with a secret key and written like each mention,
so that every mention of a person stays the same person. A surrogate keeps the type and the format: digits become digits at
the same places, letters keep their case and script, card numbers keep a valid
check digit where they had one, and names keep the gender of their form of
address. Surrogates that collide with each other or with an entity of the corpus
are drawn again until all are distinct; mailboxes and family names grow with each
draw, so that short ones never run out. Everything is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.common import documents, small_side, written

# A mailbox starts where its run of characters does, or right after another match, and is read only once.
EMAIL = r"(?:\G|(?<![\p{L}\p{N}._%+-]))[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}"
IP = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
PHONE = r"(?<![\d\w])\+?(?:\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)"
# Forms of address that tell the gender of the name after them.
MALE = r"(?:Mr\.?|Herr|Monsieur|Señor|Sr\.|господин)"
FEMALE = r"(?:Mrs\.?|Ms\.?|Frau|Madame|Mme|Señora|Sra\.|госпожа)"
NAME = rf"(?<!\p{{L}})(?:{MALE}|{FEMALE}) \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?"
ENTITY = "|".join((EMAIL, IP, CARD, PHONE, NAME))
# Surrogate first names by script and gender.
NAMES = {
    "latin": {"m": ("Adam", "Bruno", "Daniel", "Emil", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Victor"),
              "f": ("Alma", "Clara", "Diana", "Elena", "Flora", "Irma", "Laura", "Maria", "Nora", "Vera")},
    "cyrillic": {"m": ("Антон", "Борис", "Виктор", "Глеб", "Денис", "Иван", "Олег", "Павел", "Роман", "Тимур"),
                 "f": ("Алина", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья", "Юлия")},
}
# Characters that surrogates draw from, by what they replace; the first match counts.
# Letters of scripts without an alphabet here become Latin.
ALPHABETS = {
    "[0-9]": "0123456789",
    "[a-z]": "abcdefghijklmnopqrstuvwxyz",
    "[A-Z]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    r"[\p{IsCyrillic}&&\p{Ll}]": "абвгдежзиклмнопрстуфхцчшэюя",
    r"[\p{IsCyrillic}&&\p{Lu}]": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ",
    r"[\p{IsGreek}&&\p{Ll}]": "αβγδεζηθικλμνξοπρστυφχψω",
    r"[\p{IsGreek}&&\p{Lu}]": "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
    r"\p{Ll}": "àáâäèéêëìíîïòóôöùúûü",
    r"\p{Lu}": "ÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ",
    r"\p{IsHan}": "安白成东方光海和江金林明南平青山水天文西小心新月云中",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそたちつてとなにぬねの",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソタチツテトナニヌネノ",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하고노도로모보소오조초",
    r"[\p{IsArabic}&&\p{L}]": "ابتثجحدرزسشصطعغفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטיכלמנסעפצקרשת",
    r"[\p{IsDevanagari}&&\p{L}]": "कखगघचछजझटठडढतथदधनपफबभमयरलवसह",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
    r"\p{N}": "0123456789",
}
MAX_DRAWS = 12
# Letters that mailboxes and family names gain with each further draw.
GROWTH = 4


def _kind(entity: Column) -> Column:
    full = lambda pattern: entity.rlike(f"^(?:{pattern})$")
    return (F.when(full(EMAIL), "email").when(full(IP), "ip").when(full(NAME), "name")
            .when(full(PHONE), "phone").otherwise("card"))


def _last_word(text: Column) -> Column:
    return F.substring_index(text, " ", -1)


def _identity(entity: Column, kind: Column) -> Column:
    """What all mentions of an entity share: digits, the address in lower case, or gender (m, f) and name."""
    name = F.concat(F.when(entity.rlike(f"^{MALE} "), "m ").otherwise("f "), F.regexp_replace(entity, f"^(?:{MALE}|{FEMALE}) ", ""))
    return (F.when(kind == "email", F.lower(entity)).when(kind == "ip", entity).when(kind == "name", name)
            .otherwise(F.regexp_replace(entity, "[^0-9]", "")))


def _linked(mentions: DataFrame) -> DataFrame:
    """Gives a family name alone the identity of a full name in the same document.

    That is the last one before it with this family name and gender, or else the first after it.
    """
    identity, is_name = F.col("identity"), F.col("kind") == "name"
    family = F.when(is_name, F.concat(F.substring(identity, 1, 2), _last_word(identity))).otherwise(identity)
    full = F.when(is_name & identity.rlike(r"^. \S+ "), identity)
    before = Window.partitionBy("doc_id", "digest", "kind", "family").orderBy("at")
    anywhere = before.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return mentions.select("*", family.alias("family"), full.alias("full")).select(
        "doc_id", "digest", "at", "entity", "kind",
        F.coalesce(F.last("full", True).over(before), F.first("full", True).over(anywhere), "identity").alias("identity"))


def _draw(key: Column, n: Column, bits: Column) -> Column:
    """A pseudo-random number below ``bits`` for place ``n`` of an entity."""
    return F.pmod(F.xxhash64(key, n), bits).cast("int")


def _luhn(digits: Column) -> Column:
    """Weighted digit sum that is a multiple of ten for valid card numbers."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    return F.aggregate(
        F.transform(F.reverse(digits), lambda d, i: F.when(i % 2 == 1, doubled(d)).otherwise(d)),
        F.lit(0), lambda a, d: a + d)


def _like(text: Column, key: Column) -> Column:
    """``text`` with every digit and letter drawn anew, each from its own kind and script."""
    def drawn(c, i):
        out = c
        for pattern, alphabet in reversed(ALPHABETS.items()):
            at = _draw(key, i, F.lit(len(alphabet))) + 1
            out = F.when(c.rlike(pattern), F.substring(F.lit(alphabet), at, F.lit(1))).otherwise(out)
        return out
    return F.array_join(F.transform(F.split(text, ""), drawn), "")


def _surrogate(identity: Column, kind: Column, key: Column, more: int) -> Column:
    """Another identity of the same kind, a name without its gender.

    Its mailbox or family name has ``more`` letters than it needs.
    """
    host = F.regexp_extract(identity, r"@(.*)$", 1)
    email = F.concat(_like(F.concat(F.regexp_extract(identity, r"^([^@]*)@", 1), F.lit("a" * more)), key), F.lit("@"),
                     F.when(host.rlike(r"(^|\.)example\.(com|org|net)$"), host).otherwise("example.org"))
    ip = F.array_join(F.transform(F.split(identity, r"\."), lambda p, i: (
        F.when(i == 0, 1 + _draw(key, i, F.lit(222))).otherwise(_draw(key, i, F.lit(255))).cast("string"))), ".")
    # The last digit of a valid card number is chosen to keep it valid.
    numbers = lambda text: F.transform(F.split(text, ""), lambda d: d.cast("int"))
    most = F.substring(_like(identity, key), F.lit(1), F.length(identity) - 1)
    checked = F.concat(most, F.pmod(-_luhn(numbers(F.concat(most, F.lit("0")))), F.lit(10)).cast("string"))
    card = F.when(_luhn(numbers(identity)) % 10 == 0, checked).otherwise(_like(identity, key))
    # A phone number keeps its country code, which is what precedes the last ten digits.
    code = F.length(identity) - 10
    phone = F.concat(F.substring(identity, F.lit(1), code), _like(F.substring(identity, code + 1, F.lit(10)), key))
    first = lambda script, sex: F.element_at(F.array(*map(F.lit, NAMES[script][sex])), _draw(key, F.lit(-1), F.lit(10)) + 1)
    given = lambda script: F.when(identity.startswith("m "), first(script, "m")).otherwise(first(script, "f"))
    # The family name: one capital and small letters of the same script and length, five at least.
    family, cyrillic = _last_word(identity), identity.rlike(r"\p{IsCyrillic}")
    family = _like(F.rpad(family, F.greatest(F.length(family), F.lit(5)) + more, F.when(cyrillic, "а").otherwise("a")), key)
    name = F.concat_ws(" ", F.when(cyrillic, given("cyrillic")).otherwise(given("latin")), family)
    return F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "phone", phone).when(kind == "name", name).otherwise(card)


def _written_like(entity: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the format of one mention."""
    number = F.array_join(F.transform(
        F.split(entity, "[0-9]", -1), lambda gap, i: F.concat(gap, F.substring(surrogate, i + 1, F.lit(1)))), "")
    mailbox = F.regexp_extract(entity, r"^([^@]*)@", 1)
    email = F.array_join(F.transform(F.split(surrogate, ""), lambda c, i: (
        F.when(F.substring(mailbox, i + 1, F.lit(1)).rlike(r"\p{Lu}"), F.upper(c)).otherwise(c))), "")
    title = F.regexp_extract(entity, f"^(?:{MALE}|{FEMALE}) ", 0)
    is_full = F.substring(entity, F.length(title) + 1, F.length(entity)).contains(" ")
    name = F.concat(title, F.when(is_full, surrogate).otherwise(_last_word(surrogate)))
    return F.when(kind == "email", email).when(kind == "ip", surrogate).when(kind == "name", name).otherwise(number)


def surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """(kind, identity, surrogate) with distinct surrogates, none of which is itself an entity.

    Names differ in the family name already, as it may stand alone. Draws are
    repeated for entities that collide; the smallest entity of a collision keeps
    its surrogate. ``entities`` has one row per kind and identity.
    """
    taken = entities.select("kind", _last_word(F.col("identity")).alias("word"))
    open_ones, done = entities, None
    for draw in range(MAX_DRAWS):
        key = F.sha2(F.concat_ws("\x01", F.lit(secret), F.lit(str(draw)), "kind", "identity"), 256)
        drawn = written(open_ones.withColumn("key", key).withColumn(
            "surrogate", _surrogate(F.col("identity"), F.col("kind"), F.col("key"), GROWTH * draw)).drop("key")
            .withColumn("word", _last_word(F.col("surrogate"))), "surrogates-drawn")
        free = drawn.groupBy("kind", "word").agg(F.min("identity").alias("identity")).join(taken, ["kind", "word"], "left_anti")
        if done is not None:
            free = free.join(done.select("kind", "word"), ["kind", "word"], "left_anti")
        kept = written(drawn.join(free.select("kind", "identity"), ["kind", "identity"], "left_semi"), "surrogates")
        done = kept if done is None else done.unionByName(kept)
        open_ones = written(drawn.join(kept.select("kind", "identity"), ["kind", "identity"], "left_anti")
                            .select("kind", "identity"), "surrogates-open")
        if open_ones.isEmpty():
            return done.drop("word")
    raise RuntimeError(f"surrogates still collide after {MAX_DRAWS} draws")


def replace_entities(docs: DataFrame, secret: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_entities, text): every document with its personal data replaced.

    Equal entities get equal surrogates in all documents, different ones
    different surrogates. A phone number with and one without its country code
    count as different. Null texts stay null with no entities. Rows with equal
    or null ids are fine; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    # Every entity holds a digit or follows a form of address: most texts need no closer look.
    found = F.regexp_extract_all("text", F.lit(f"({ENTITY})"), F.lit(1))
    marked = written(
        rows.where(F.col("text").rlike(rf"\d|@|{MALE}|{FEMALE}")).withColumn("found", found).where(F.size("found") > 0)
        .select("doc_id", F.md5("text").alias("digest"), "found").distinct(), "entities-found")
    each = marked.select("doc_id", "digest", F.posexplode("found").alias("at", "entity")).withColumn("kind", _kind(F.col("entity")))
    mentions = written(_linked(each.withColumn("identity", _identity(F.col("entity"), F.col("kind")))), "entity-mentions")
    entities = written(mentions.select("kind", "identity").distinct(), "entities")
    chosen = small_side(written(surrogates(entities, secret), "surrogate-table"))
    # The mentions of a document, in order, with their surrogates.
    mapped = (
        mentions.join(chosen, ["kind", "identity"])
        .withColumn("surrogate", _written_like(F.col("entity"), F.col("kind"), F.col("surrogate"))).groupBy("doc_id", "digest")
        .agg(F.sort_array(F.collect_list(F.struct("at", "surrogate"))).alias("new"))
    )
    gaps = F.split("text", ENTITY, -1)
    rebuilt = F.array_join(F.transform(
        F.col("gaps"), lambda gap, i: F.concat(gap, F.coalesce(F.get(F.col("new"), i)["surrogate"], F.lit("")))), "")
    same = rows["doc_id"].eqNullSafe(mapped["doc_id"]) & (F.md5(rows["text"]) == mapped["digest"])
    return (
        rows.join(mapped, same, "left").select(rows["doc_id"], "text", "new", F.when(F.col("new").isNotNull(), gaps).alias("gaps"))
        .select("doc_id", F.greatest(F.size(F.coalesce("new", F.array())), F.lit(0)).cast("long").alias("n_entities"),
                F.when(F.col("new").isNull(), F.col("text")).otherwise(rebuilt).alias("text"))
    )


def pii_surrogates(spark: SparkSession, root: str, secret: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates drawn with ``secret``.

    Whoever knows the secret can draw the same surrogates again, so keep it private.
    """
    return replace_entities(documents(spark, root), secret)

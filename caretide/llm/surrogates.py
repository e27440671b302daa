"""Replacing personal data and secrets by made-up values that keep the text usable.

Every detected value gets one keyed replacement in the whole corpus: the same
value always the same one, different values different ones, of the same type
and format. Mentions that differ only in letter case (e-mail addresses) or in
separators (card, phone, identity and account numbers) count as the same value.

People are found by a title or a common given name. Their given and family names
are replaced one by one, so that "Mr. John Smith", "John Smith" and "Mr. Smith"
keep one family name and relatives still share theirs. New given names have the
same gender, all new names the same script.

Replacements are drawn by a keyed hash. Two values may draw the same one, or one
that the corpus already holds; such draws are found by grouping all values of
the corpus and repeated until none is left. Only values travel, not texts, until
each text receives the replacements of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretide.llm.columns import let, lower_ascii
from caretide.sources.tables import work_dir, write_snapshot

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_MALE = "Mr|Herr|Monsieur|Señor|господин"
_FEMALE = "Mrs|Ms|Miss|Frau|Madame|Señora|госпожа"
_TITLE = rf"(?:{_FEMALE}|{_MALE}|Dr|Prof|Professor|доктор|профессор)"

#: Common given names, which show a person without a title.
GIVEN_NAMES = {
    "male": (
        "Adam Alexander Andrew Anthony Antonio Benjamin Brian Bruno Carl Carlos Charles Christopher Daniel David Diego "
        "Edward Emil Eric Felix Francisco François Frank Georg George Hans Henry Hugo Ivan Jack Jacques James Jason Javier "
        "Jean John Jonas Jorge Joseph José Juan Karl Kevin Klaus Leon Luis Manuel Marco Matthew Michael Michel Miguel "
        "Nicholas Noel Oscar Pablo Patrick Paul Pedro Peter Philippe Pierre Richard Robert Ryan Samuel Simon Stefan Steven "
        "Thomas Timothy Walter William Wolfgang Александр Алексей Андрей Антон Борис Виктор Владимир Дмитрий Иван Михаил "
        "Николай Олег Павел Роман Сергей").split(),
    "female": (
        "Alice Alma Amanda Amy Ana Andrea Angela Anna Anne Barbara Berta Camille Carmen Carol Catherine Charlotte Claire "
        "Clara Deborah Diana Elena Elizabeth Elsa Emily Emma Flora Greta Hannah Heike Helen Helena Ines Isabel Jane Jennifer "
        "Jessica Julia Julie Karen Laura Linda Lisa Lucía Margaret Maria Marie Marta Mary María Michelle Monika Nancy Nicole "
        "Nora Olga Patricia Paula Petra Rachel Rebecca Sabine Sandra Sara Sarah Sophie Susan Teresa Ursula Анна Вера Дарья "
        "Елена Ирина Мария Наталья Нина Ольга Татьяна Юлия").split(),
}
_GIVEN = f"(?:{'|'.join(GIVEN_NAMES['male'] + GIVEN_NAMES['female'])})"
_WORD = r"\p{Lu}\p{L}+"

#: The name of a secret with what stands between it and the value or its quote.
_SECRET = (
    r"[\w-]*?(?i:password|passwd|passphrase|pwd|secret|token|(?:api|access|secret|private)[_-]?key)"
    r"[\"']?[ \t]{0,3}[:=][ \t]{0,3}")

#: What counts as a value of each type, tried in this order. A secret comes with its name.
PATTERNS = {
    "email": r"(?<![.%+-])[\p{L}\w.%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "ip": rf"(?<!\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\w)",
    "identity": r"\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?:\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?:\1\d{3})?|3\d{3}[ -]\d{6}[ -]\d{4,5}|[3-6]\d{12,18})(?!\w)",
    "phone": r"(?<!\+)(?:\+\d(?:[ ./()-]{0,2}\d){6,14}|[2-9]\d{9}|(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\w)",
    "key": r"AKIA[A-Z0-9]{16}(?!\w)",
    "account": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "secret": rf"(?=[\w-]++[\"']?[ \t]{{0,3}}[:=]){_SECRET}(?:\"[^\"\n]+\"|'[^'\n]+'|[^\s\"']+)",
    "name": rf"(?:{_TITLE}\.? {_WORD}(?: {_WORD})?|(?=\p{{Lu}}){_GIVEN} {_WORD})",
}
#: Values start where no word is under way, which rules out most places of a text at once.
ANY_VALUE = rf"(?<![\w\p{{IsLatin}}\p{{IsCyrillic}}])(?:{'|'.join(PATTERNS.values())})"

#: Given names and syllables of surnames, by script and gender.
NAMES = {
    ("latin", "male"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Leon Marco Noel Oscar Paul Simon".split(),
    ("latin", "female"): "Alma Berta Clara Diana Elsa Flora Greta Helena Ines Julia Laura Marta Nora Olga Paula Sara".split(),
    ("cyrillic", "male"): "Антон Борис Виктор Денис Егор Иван Кирилл Лев Максим Олег Павел Роман".split(),
    ("cyrillic", "female"): "Анна Вера Дарья Елена Жанна Ирина Лидия Мария Нина Ольга Софья Юлия".split(),
}
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ka ke la le lo ma me mo na ne no ra re ro sa se ta te va ve".split(),
    "cyrillic": "ба бе бо да де до га го ка ке ла ле ло ма ме мо на не но ра ре ро са се та те ва ве".split(),
}


def value_type(value: Column) -> Column:
    whole = {k: F.rlike(value, F.lit(rf"^(?:{p})\z")) for k, p in PATTERNS.items() if k != "secret"}
    return reduce(lambda found, k: F.when(whole[k], F.lit(k)).otherwise(found), reversed(list(whole)), F.lit("secret"))


def _parts(value: Column, kind: Column) -> Column:
    """What is replaced in a mention: ``kind`` and ``core``, the same for all mentions of one value, and the text around it."""
    def part(kind: Column, core: Column, before: Column = F.lit(""), after: Column = F.lit("")) -> Column:
        return F.struct(kind.alias("kind"), core.alias("core"), before.alias("before"), after.alias("after"))

    title = F.regexp_extract(value, rf"^{_TITLE}\.? ", 0)
    names = F.split(F.substring(value, F.char_length(title) + 1, F.char_length(value)), " ")
    given, family = F.get(names, F.lit(0)), F.element_at(names, -1)
    female = F.rlike(title, F.lit(rf"^(?:{_FEMALE})\b")) | (
        ~F.rlike(title, F.lit(rf"^(?:{_MALE})\b")) & given.isin(GIVEN_NAMES["female"]))
    given_kind = F.when(female, F.lit("given female")).otherwise(F.lit("given male"))
    opening = F.regexp_extract(value, rf"^{_SECRET}[\"']?", 0)
    hidden = F.substring(value, F.char_length(opening) + 1, F.char_length(value))
    closing = F.regexp_extract(hidden, r"[\"']\z", 0)
    core = F.when(kind == "email", lower_ascii(value)).when(
        kind.isin("card", "phone", "identity"), F.regexp_replace(value, r"\D", "")).when(
        kind == "account", F.replace(value, F.lit(" "), F.lit(""))).otherwise(value)
    return (
        F.when((kind == "name") & (F.size(names) > 1), F.array(
            part(given_kind, given, title), part(F.lit("family"), family, F.lit(" "))))
        .when(kind == "name", F.array(part(F.lit("family"), family, title)))
        .when(kind == "secret", F.array(part(
            kind, F.substring(hidden, F.lit(1), F.char_length(hidden) - F.char_length(closing)), opening, closing)))
        .otherwise(F.array(part(kind, core)))
    )


def _draw(kind: Column, core: Column, turn: Column, key: str) -> Column:
    """The replacement for a value's core in draw number ``turn``."""
    digest = F.sha2(F.concat_ws("\n", F.lit(key), turn.cast("string"), kind, core, F.lit(key)), 256)

    def of(seed: Column) -> Column:
        def number(n: int, *at) -> Column:
            return F.pmod(F.xxhash64(seed, *at), F.lit(n)).cast("int")

        def pick(items: list[str], *at) -> Column:
            return F.get(F.split(F.lit(" ".join(items)), " "), number(len(items), *at))

        def alike(text: Column, kept: Column) -> Column:
            """Other digits for digits and letters for letters, after the first ``kept`` characters."""
            hexadecimal = F.rlike(text, F.lit(r"^[0-9a-f]+\z"))
            letters = "abcdefghijklmnopqrstuvwxyz"

            def other(c: Column, i: Column) -> Column:
                return (
                    F.when(i < kept, c)
                    .when(F.rlike(c, F.lit("[0-9]")), number(10, i).cast("string"))
                    .when(hexadecimal, F.substring(F.lit(letters), number(6, i) + 1, F.lit(1)))
                    .when(F.rlike(c, F.lit("[a-z]")), F.substring(F.lit(letters), number(26, i) + 1, F.lit(1)))
                    .when(F.rlike(c, F.lit("[A-Z]")), F.substring(F.lit(letters.upper()), number(26, i) + 1, F.lit(1)))
                    .when(F.rlike(c, F.lit(r"\p{L}")), F.substring(F.lit(letters), number(26, i) + 1, F.lit(1)))
                    .when(F.rlike(c, F.lit(r"\p{N}")), number(10, i).cast("string"))
                    .otherwise(c)
                )
            return F.array_join(F.transform(F.split(text, ""), other), "")

        # Short values run out of combinations; later draws are longer.
        longer = F.when(turn > 3, F.substring(seed, F.lit(1), turn)).otherwise(F.lit(""))
        domain = F.substring_index(core, "@", -1)
        reserved = F.rlike(domain, F.lit(r"(?:^|\.)example\.(?:com|net|org)\z"))
        email = F.concat(
            alike(F.substring_index(core, "@", 1), F.lit(0)), longer, F.lit("@"),
            F.when(reserved, domain).otherwise(pick(["example.com", "example.net", "example.org"], F.lit("domain"))))
        ip = F.concat_ws(".", *[(number(254, F.lit(i)) + 1).cast("string") for i in range(4)])
        ip = F.when(turn > 3, F.concat(F.lit("2001:db8::"), F.concat_ws(
            ":", *[F.substring(seed, 4 * i + 1, 4) for i in range(4)]))).otherwise(ip)

        def person(script: str) -> Column:
            def syllables(n: Column) -> Column:
                return F.array_join(F.transform(F.sequence(F.lit(1), n), lambda i: pick(SYLLABLES[script], i)), "")

            given = F.when(kind == "given female", pick(NAMES[script, "female"], F.lit("given"))).otherwise(
                pick(NAMES[script, "male"], F.lit("given")))
            return F.when(kind == "family", F.initcap(syllables(turn + 3))).when(turn == 0, given).otherwise(
                F.concat(given, syllables(turn)))

        name = F.when(F.rlike(core, F.lit(r"\p{IsCyrillic}\z")), person("cyrillic")).otherwise(person("latin"))
        kept = F.when(kind == "key", 4).when(kind == "account", 2).when(kind == "card", 1).when(
            kind == "phone", F.greatest(F.char_length(core) - 10, F.lit(0))).otherwise(0)
        more = F.when(kind.isin("card", "phone", "identity"), F.translate(longer, "abcdef", "012345")).when(
            kind.isin("key", "account"), F.upper(longer)).otherwise(longer)
        # A secret of symbols alone has nothing to exchange.
        symbols = (kind == "secret") & ~F.rlike(core, F.lit(r"[\p{L}\p{N}]"))
        return F.when(kind == "email", email).when(kind == "ip", ip).when(
            kind.isin("given male", "given female", "family"), name).when(
            symbols, F.substring(seed, F.lit(1), turn + 8)).otherwise(F.concat(alike(core, kept), more))

    return let(digest, of)


def _written_like(value: Column, kind: Column, surrogate: Column) -> Column:
    """The replacement with the separators of the mention it stands for."""
    digits = F.split(surrogate, "")
    # each digit of the mention takes the next digit of the replacement
    at = lambda chars, i: F.char_length(F.regexp_replace(F.array_join(F.slice(chars, 1, i + 1), ""), r"\D", "")) - 1
    spaced = let(F.split(value, ""), lambda chars: F.array_join(F.transform(
        chars, lambda c, i: F.when(F.rlike(c, F.lit(r"\d")), F.get(digits, at(chars, i))).otherwise(c)), ""))
    rest = F.substring(surrogate, F.char_length(F.regexp_replace(value, r"\D", "")) + 1, F.char_length(surrogate))
    return F.when(kind.isin("card", "phone", "identity"), F.concat(spaced, rest)).when(
        (kind == "account") & F.contains(value, F.lit(" ")), F.regexp_replace(surrogate, "(.{4})(?=.)", "$1 ")).otherwise(surrogate)


def draw_surrogates(values: DataFrame, key: str) -> DataFrame:
    """One row per different ``kind`` and ``core`` with its ``surrogate``, all different and none of them a core."""
    spark = values.sparkSession
    cores = values.select("kind", "core").distinct().withColumn("turn", F.lit(0))
    while True:  # later draws are longer, so each value finds a free one
        drawn = write_snapshot(
            cores.select("kind", "core", "turn", _draw(F.col("kind"), F.col("core"), F.col("turn"), key).alias("surrogate")),
            work_dir(spark, "surrogates"))
        # The first of those that share a draw keeps it, unless it is a real value.
        owner = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("turn", "core")).alias("owner"))
        real = drawn.select("kind", F.col("core").alias("surrogate"), F.lit(True).alias("real"))
        judged = drawn.join(owner, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left").withColumn(
            "again", F.col("real").isNotNull() | (F.col("owner.core") != F.col("core")))
        judged = write_snapshot(judged.select("kind", "core", "turn", "again"), work_dir(spark, "surrogates"))
        if judged.where("again").isEmpty():
            return drawn.select("kind", "core", "surrogate")
        cores = judged.select("kind", "core", (F.col("turn") + F.col("again").cast("int")).alias("turn"))


def replace_personal_data(docs: DataFrame, secret: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` with the values in its text replaced, and ``n_replaced`` saying how many.

    ``secret`` keys the draw: the same secret gives the same replacements for the same corpus.
    Null and empty texts stay as they are. Repeated rows come out alike. An input column
    ``n_replaced`` is replaced, all others are kept.
    """
    spark = docs.sparkSession
    found = F.regexp_extract_all(F.col("text"), F.lit(ANY_VALUE), F.lit(0))
    mentions = (
        docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
        .select("key", "text_key", F.explode(F.array_distinct(found)).alias("value"))
        .select("*", F.posexplode(_parts(F.col("value"), value_type(F.col("value")))).alias("part", "_part"))
        .select("key", "text_key", "value", "part", "_part.*")
    )
    mentions = write_snapshot(mentions.distinct(), work_dir(spark, "surrogates"))
    written = F.concat("before", _written_like(F.col("value"), F.col("kind"), F.col("surrogate")), "after")
    ready = (
        mentions.join(draw_surrogates(mentions, secret), ["kind", "core"])
        .groupBy("key", "text_key", "value")
        .agg(F.sort_array(F.collect_list(F.struct("part", written.alias("written")))).alias("parts"))
        .groupBy("key", "text_key")
        .agg(F.map_from_entries(F.collect_list(F.struct("value", F.array_join("parts.written", "")))).alias("_new"))
    )

    body = F.col(text)
    values = F.regexp_extract_all(body, F.lit(ANY_VALUE), F.lit(0))
    pieces = F.zip_with(
        F.split(body, ANY_VALUE, -1), F.transform(values, lambda v: F.element_at("_new", v)),
        lambda piece, new: F.concat(piece, F.coalesce(new, F.lit(""))))
    joined = docs.withColumn("_text_key", F.xxhash64(text)).join(
        ready.withColumnsRenamed({"key": "_key", "text_key": "_value_text"}),
        F.col(key).eqNullSafe(F.col("_key")) & (F.col("_text_key") == F.col("_value_text")), "left")
    known = F.col("_new").isNotNull()
    return (
        joined.withColumn("n_replaced", F.when(known, F.size(values)).otherwise(0))
        .withColumn(text, F.when(known, F.array_join(pieces, "")).otherwise(body))
        .select(*[c for c in docs.columns if c != "n_replaced"], "n_replaced")
    )

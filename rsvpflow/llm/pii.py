"""Personal data replaced by surrogates.

Mail addresses, phone, card, account and social security numbers, IP addresses,
secret keys and titled names are replaced by invented ones of the same type and
look: digits stay digits, punctuation stays, and a name is replaced by one of the
same gender and script. A surrogate follows from the entity and a key, so an entity
has one surrogate in all documents, and without the key it cannot be traced back.

An entity is told by its core, not its spelling: a phone number with other brackets
or without its country code, or a mail address in other capitals, is the same one.
Given and family names are replaced each for itself, so "Mr. Smith" keeps the family
name of "Mr. John Smith".

Two entities might get the same surrogate, or one that is a real entity elsewhere.
Such clashes are found over all documents, and the entities concerned draw again
until none is left. Names, mail addresses and keys grow with each draw, so they never
run out; numbers keep their length.

Only DataFrame functions are used. Documents without entities are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpflow.session import materialize

#: Titles before a name, by the gender they tell; those of "n" tell none.
TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme", "Signora", "Госпожа"],
    "m": ["Mr", "Sir", "Herr", "Señor", "Sr", "Monsieur", "Signor", "Господин"],
    "n": ["Dr", "Prof", "Professor", "Mx"],
}
TITLE = rf"(?:{'|'.join(title for titles in TITLES.values() for title in titles)})\.? "
NAME = r"\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"

#: How well-known services begin their keys.
KEY_PREFIX = r"(?:(?:sk|pk|rk)_(?:live|test)_|sk-|gh[opsu]_|xox[abp]-|AKIA|AIza)"

#: Entity types and their patterns; the first that matches at a place counts.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9])[A-Za-z0-9][A-Za-z0-9._%+-]{0,255}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "ipv6": r"(?<![0-9A-Za-z:])(?=[a-fA-F:]{0,39}\d)(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}|(?:[0-9a-fA-F]{1,4}:){1,6}(?::[0-9a-fA-F]{1,4}){1,6})(?![0-9A-Za-z:])",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d[A-Z0-9]{3}){2,6}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?!-?\d)",
    "phone": r"\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,4}(?!\d)|\(\d{3}\) ?\d{3}[-. ]\d{4}(?!\d)|(?<![\d.-])\d{3}[-.]\d{3}[-.]\d{4}(?![.-]?\d)",
    "card": r"(?<!\d)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
    "secret": rf"(?<![A-Za-z0-9])(?:{KEY_PREFIX}[A-Za-z0-9_-]{{12,128}}"
              r"|(?=[a-fA-F]{0,31}\d)(?=\d{0,127}[a-fA-F])[0-9a-fA-F]{32,128}"
              r"|(?=[A-Za-z0-9]{32})(?=[A-Za-z]{0,127}\d)(?=[a-z0-9]{0,127}[A-Z])(?=[A-Z0-9]{0,127}[a-z])[A-Za-z0-9]{32,128})(?![A-Za-z0-9])",
    "name": rf"(?<!\p{{L}})(?:{TITLE}){{1,3}}{NAME}(?: {NAME})?",
}

#: Types whose digits and letters count, however they are set apart.
SPACED = ["phone", "card", "ssn", "iban"]

#: Digits at the end of a phone number that tell it; those before are the country's.
PHONE_DIGITS = 10

#: Invented given names by gender and script, and family names by script.
GIVEN = {
    ("f", "latin"): ["Alma", "Berta", "Clara", "Delia", "Edith", "Flora", "Greta", "Helen", "Irma", "Julia", "Karla", "Laura", "Marta", "Nora", "Olga", "Paula"],
    ("m", "latin"): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Georg", "Hugo", "Ivan", "Jonas", "Kurt", "Leo", "Martin", "Noah", "Oscar", "Paul"],
    ("n", "latin"): ["Alex", "Andrea", "Casey", "Charlie", "Dominique", "Jamie", "Jordan", "Kim", "Luca", "Morgan", "Quinn", "Robin", "Sam", "Sascha", "Taylor", "Toni"],
    ("f", "cyrillic"): ["Анна", "Вера", "Дарья", "Елена", "Зоя", "Ирина", "Мария", "Нина"],
    ("m", "cyrillic"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Иван", "Олег", "Павел"],
    ("n", "cyrillic"): ["Валя", "Женя", "Паша", "Саша", "Слава", "Шура"],
}

#: Syllables that family names are made of, by script.
SYLLABLES = {"latin": ["ba", "den", "fo", "gar", "hal", "ke", "lin", "mor", "ne", "pol", "ra", "sen", "ti", "vol", "win", "zer"],
             "cyrillic": ["ба", "вен", "го", "дар", "жу", "кол", "ла", "мир", "не", "пол", "ра", "сен", "ти", "фо", "хан", "шу"]}

ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())

#: Hexadecimal digits and what a surrogate's digits, letters and hexadecimal letters are drawn from by them.
HEX = "0123456789abcdef"
DIGITS, LETTERS, HEX_LETTERS = "0123456789372615", "abcdefghijklmnop", "abcdefabcdeffade"


def entity_type(mention: Column) -> Column:
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(mention.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _letters(text: Column) -> Column:
    """The text's digits and ASCII letters."""
    return F.regexp_replace(text, "[^0-9A-Za-z]", "")


def _title(mention: Column) -> Column:
    return F.regexp_extract(mention, f"^(?:{TITLE})+", 0)


def entity_parts(mention: Column, kind: Column) -> Column:
    """What of a mention is replaced: an array of ``kind`` and ``core``, two for a name with a given name, else one."""
    part = lambda kind, core: F.struct(kind.alias("kind"), core.alias("core"))
    title = _title(mention)
    has = lambda gender: title.rlike(rf"(?:^| )(?:{'|'.join(TITLES[gender])})\b")
    gender = F.when(has("f"), "given f").when(has("m"), "given m").otherwise("given n")
    names = F.split(F.substring(mention, F.length(title) + 1, F.length(mention)), " ")
    family = part(F.lit("family"), F.element_at(names, -1))
    core = (F.when(kind == "phone", F.right(_letters(mention), F.lit(PHONE_DIGITS))).when(kind.isin(SPACED), _letters(mention))
            .when(kind.isin("email", "ipv6"), F.lower(mention)).otherwise(mention))
    return F.when(kind != "name", F.array(part(kind, core))).when(F.size(names) > 1, F.array(part(gender, names[0]), family)).otherwise(F.array(family))


def _stream(kind: Column, core: Column, key: str, attempt: int) -> Column:
    """256 hexadecimal digits that depend on key, entity and attempt."""
    part = lambda i: F.sha2(F.concat_ws("\x00", F.lit(key), F.lit(str(i)), F.lit(str(attempt)), kind, core), 256)
    return F.concat(*(part(i) for i in range(4)))


def _redrawn(text: Column, stream: Column, letters: str) -> Column:
    """The text with every digit and ASCII letter drawn anew."""
    def drawn(char: Column, i: Column) -> Column:
        digit = F.substring(stream, i % 256 + 1, F.lit(1))
        return (
            F.when(char.rlike("[0-9]"), F.translate(digit, HEX, DIGITS))
            .when(char.rlike("[a-z]"), F.translate(digit, HEX, letters))
            .when(char.rlike("[A-Z]"), F.upper(F.translate(digit, HEX, letters))).otherwise(char))

    return F.array_join(F.transform(F.split(text, ""), drawn), "")


def _picked(options: list[str], stream: Column, at: int) -> Column:
    number = F.conv(F.substring(stream, at, 4), 16, 10).cast("int")
    return F.element_at(F.array(*map(F.lit, options)), number % len(options) + 1)


def _name(kind: Column, core: Column, stream: Column, attempt: int) -> Column:
    """A given name of the gender or a family name, in the script of the core.

    Every second attempt joins another given name by a hyphen, and each makes family
    names longer by a syllable.
    """
    made = F.lit(None).cast("string")
    for script, holds in (("latin", F.lit(True)), ("cyrillic", core.rlike(r"\p{IsCyrillic}"))):
        family = F.initcap(F.concat(*(_picked(SYLLABLES[script], stream, at) for at in range(5, 5 + 4 * min(4 + attempt, 60), 4))))
        named = family
        for gender in "fmn":
            given = F.concat_ws("-", *(_picked(GIVEN[gender, script], stream, at) for at in range(1, 2 + 4 * min(attempt // 2, 60), 4)))
            named = F.when(kind == f"given {gender}", given).otherwise(named)
        made = F.when(holds, named).otherwise(made)
    return made


def surrogate(kind: Column, core: Column, key: str, attempt: int) -> Column:
    """An invented core of the same type."""
    stream = _stream(kind, core, key, attempt)
    number = lambda at: (F.conv(F.substring(stream, at, 6), 16, 10).cast("int") % 254 + 1).cast("string")
    longer = F.translate(F.substring(stream, 256 - min(attempt, 60), min(attempt, 60)), HEX, LETTERS)
    ending = F.regexp_extract(core, r"\.[A-Za-z]+$", 0)
    mail = F.concat(longer, _redrawn(F.regexp_replace(core, r"\.[A-Za-z]+$", ""), stream, LETTERS), ending)
    prefix = F.regexp_extract(core, f"^{KEY_PREFIX}", 0)
    secret = F.concat(prefix, _redrawn(F.substring(core, F.length(prefix) + 1, F.length(core)), stream, LETTERS), longer)
    return (
        F.when(kind == "email", mail).when(kind == "ip", F.concat_ws(".", *(number(at) for at in (1, 7, 13, 19))))
        .when((kind == "ipv6") | (kind == "secret") & core.rlike("^[0-9a-fA-F]+$"), _redrawn(core, stream, HEX_LETTERS))
        .when(kind == "secret", secret).when(kind == "iban", F.concat(F.left(core, F.lit(2)), _redrawn(F.substring(core, 3, 64), stream, LETTERS)))
        .when(kind.isin(SPACED), _redrawn(core, stream, LETTERS)).otherwise(_name(kind, core, stream, attempt)))


def assign_surrogates(parts: DataFrame, key: str) -> DataFrame:
    """``kind``, ``core`` and a ``surrogate`` that no other entity has and that is no entity itself.

    Of entities that draw the same, the first in order keeps it and the others
    draw again. Each further draw concerns a small part of those before it.
    """
    entity = ["kind", "core"]
    attempt = 0
    state = materialize(parts.select(*entity).distinct().withColumn("surrogate", surrogate(F.col("kind"), F.col("core"), key, 0)), "surrogates")
    while True:
        owners = state.groupBy("surrogate").agg(F.min(F.struct(*entity)).alias("owner"), F.count(F.lit(1)).alias("n")).where("n > 1")
        lost = state.join(owners, "surrogate").where(F.struct(*entity) != F.col("owner")).select(*entity)
        real = state.join(state.select(F.col("core").alias("surrogate")), "surrogate", "left_semi").select(*entity)
        again = materialize(lost.union(real).distinct().withColumn("again", F.lit(True)), "surrogates")
        if again.isEmpty():
            return state
        attempt += 1
        fresh = surrogate(F.col("kind"), F.col("core"), key, attempt)
        state = materialize(state.join(again, entity, "left").select(
            *entity, F.when(F.col("again"), fresh).otherwise(F.col("surrogate")).alias("surrogate")), "surrogates")


def _written(mention: Column, kind: Column, part: Column, new: Column) -> Column:
    """The surrogate of one part of a mention, set as the mention is."""
    letters = _letters(mention)
    full = F.concat(F.left(letters, F.length(letters) - F.length(new)), new)
    upto = lambda i: F.length(_letters(F.substring(mention, F.lit(1), i + 1)))
    spaced = F.array_join(F.transform(F.split(mention, ""), lambda char, i: F.when(char.rlike("[0-9A-Za-z]"), F.substring(full, upto(i), F.lit(1))).otherwise(char)), "")
    return (
        F.when(kind.isin(SPACED), spaced).when(kind.isin("email", "ipv6") & (mention == F.upper(mention)), F.upper(new))
        .when(kind != "name", new).when(part == 0, F.concat(_title(mention), new)).otherwise(F.concat(F.lit(" "), new)))


def replace_entities(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its personal data replaced.

    One row per row of ``docs``: its id, ``text`` and ``n_entities``. Text outside
    entities stays as it is; a null text stays null and has none. Repeated rows
    with one id are handled each for itself. Texts may be of any length.
    """
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col), text.alias("text"))
    holds = F.coalesce(F.col("text").rlike(ENTITY), F.lit(False))
    clean = rows.where(~holds).select(id_col, "text", F.lit(0).cast("long").alias("n_entities"))

    marked = rows.where(holds).withColumn("entities", F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)))
    marked = materialize(marked.withColumn("row", F.monotonically_increasing_id()), "personal-data").withColumn("n_entities", F.size("entities").cast("long"))
    mentions = marked.select("row", F.posexplode("entities").alias("at", "mention")).withColumn("type", entity_type(F.col("mention")))
    parts = mentions.select("*", F.posexplode(entity_parts(F.col("mention"), F.col("type"))).alias("part", "entity")).select(
        "row", "at", "mention", "type", "part", "entity.*")
    parts = materialize(parts, "personal-data")
    written = parts.join(assign_surrogates(parts, key), ["kind", "core"]).select(
        "row", "at", "part", _written(F.col("mention"), F.col("type"), F.col("part"), F.col("surrogate")).alias("new"))
    in_order = lambda *order: F.transform(F.array_sort(F.collect_list(F.struct(*order, "new"))), lambda x: x["new"])
    chosen = written.groupBy("row", "at").agg(F.array_join(in_order("part"), "").alias("new")).groupBy("row").agg(in_order("at").alias("surrogates"))
    gaps = F.split("text", ENTITY, -1)
    pieces = F.zip_with(gaps, F.col("surrogates"), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    replaced = marked.join(chosen, "row").select(id_col, F.array_join(pieces, "").alias("text"), "n_entities")
    return clean.union(replaced)

"""Personal data replaced by keyed surrogates of the same kind and form.

Found in texts: e-mail addresses, phone, card and social security numbers, IBANs,
IP addresses, access keys, passwords and tokens, and names after a form of
address. A surrogate keeps the length, the separators and the class of each
character; names keep gender and script, card numbers their check digit's
validity. It follows from a secret key and the value alone, so an entity has the
same surrogate in all documents, and without the key nobody can tell it from
another.

Two entities must not share a surrogate, and none may be another real entity.
All distinct entities of the corpus are therefore checked: where two collide, all
but one are drawn again, until none do. The few redrawn ones go to all tasks if
they are at most ``MOST_SENT``; more are joined to the documents that hold them.

Defined cases: null texts stay null; text without entities is unchanged; rows
with a null id are treated like others; an empty table gives no rows. All other
columns are kept.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinledger.session import materialize

MOST_SENT = 100_000

# Forms of address, by the gender they tell.
MALE_TITLES = ("Mr", "Sir", "Herr", "Monsieur", "Señor", "Don", "господин", "г-н")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Señora", "Doña", "госпожа", "г-жа")
# Given names used as surrogates, by script and gender.
GIVEN_NAMES = {
    ("latin", "male"): ("Adam", "Bruno", "Carl", "Daniel", "Emil", "Felix", "Hugo", "Jonas", "Leon", "Martin", "Oscar", "Paul"),
    ("latin", "female"): ("Alma", "Bella", "Clara", "Diana", "Emma", "Flora", "Helena", "Julia", "Laura", "Maria", "Olivia", "Paula"),
    ("cyrillic", "male"): ("Антон", "Борис", "Виктор", "Денис", "Иван", "Кирилл", "Максим", "Павел"),
    ("cyrillic", "female"): ("Анна", "Вера", "Дарья", "Елена", "Ирина", "Ксения", "Мария", "Ольга"),
}
# Syllables of surrogate surnames, and their endings by gender.
SYLLABLES = {
    "latin": ("ba", "den", "fer", "gal", "hol", "kin", "lor", "mar", "nel", "par", "ros", "san", "tor", "val", "wes", "zim"),
    "cyrillic": ("бар", "вол", "гор", "дан", "зим", "кал", "лаз", "мор", "нов", "пав", "рост", "сав", "тих", "фед", "хар", "чер"),
}
ENDINGS = {("latin", "male"): "", ("latin", "female"): "", ("cyrillic", "male"): "ов", ("cyrillic", "female"): "ова"}

_TITLES = "|".join(sorted((*MALE_TITLES, *FEMALE_TITLES), key=len, reverse=True))
_NAME = r"[A-ZÀ-ÖØ-ÞА-ЯЁ][a-zß-öø-ÿа-яё'’-]+"
PATTERN = re.compile(
    rf"""
    (?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)
    |(?i:password|passwd|pwd|secret|token|api[_-]?key)\s*[=:]\s*["']?(?P<secret>[^\s"'<>]{{6,}})
    |\b(?P<access>(?:AKIA|ASIA)[A-Z0-9]{{16}}|gh[pousr]_[A-Za-z0-9]{{30,}}|sk-[A-Za-z0-9_-]{{20,}})
    |\b(?P<iban>[A-Z]{{2}}\d\d(?:[ ]?[A-Z0-9]{{4}}){{3,7}}(?:[ ]?[A-Z0-9]{{1,3}})?)\b
    |(?<![\w.])(?P<ssn>\d{{3}}-\d\d-\d{{4}})(?![\w-])
    |(?<![\w.+-])(?P<card>\d(?:[ -]?\d){{12,18}})(?![\w-])
    |(?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){{3}}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\w]|\.\d)
    |(?<![\w.])(?P<phone>\+\d{{1,3}}(?:[ .-]?\(?\d{{2,4}}\)?){{2,5}}|\(?\d{{3}}\)?[ .-]\d{{3}}[ .-]\d{{4}})(?!\w)
    |\b(?P<title>{_TITLES})\.?[ ](?P<name>{_NAME}(?:[ ]{_NAME})?)
    """,
    re.VERBOSE,
)
# Texts without any of these hold no entity: a quick test before the pattern above.
_HINT = rf"@|\d[\d .()-]{{5,}}\d|(?:AKIA|ASIA)[A-Z0-9]|gh[pousr]_|sk-|(?i:password|passwd|pwd|secret|token|api[_-]?key)\s*[=:]|(?:{_TITLES})\.? "

Entity = tuple[str, str]


def _script(word: str) -> str:
    return "cyrillic" if "Ѐ" <= word[0] <= "ӿ" else "latin"


def entities(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and kind of each entity. A name's words are entities of their own, so parts of it stay recognisable."""
    surnames: dict[str, str] = {}
    spans, place = [], 0
    while found := PATTERN.search(text, place):
        kind, place = found.lastgroup, found.end()
        if kind == "card":
            # other numbers may stand beside a card's, and most long numbers are no cards at all
            start, ends = found.start(), [m.end() for m in re.finditer(r"\d+", found[0])]
            valid = [end for end in ends if _valid_card(found[0][:end])]
            place = start + (valid[-1] if valid else ends[0])
            spans += [(start, place, kind)] if valid else []
        elif kind != "name":
            spans.append((*found.span(kind), kind))
        if kind != "name":
            continue
        gender = "male" if found["title"] in MALE_TITLES else "female"
        at = found.start("name")
        words = found["name"].split(" ")
        for word in words[:-1]:
            spans.append((at, at + len(word), f"given/{gender}"))
            at += len(word) + 1
        # a surname without a gendered form belongs to a whole family
        kind = f"surname/{gender if _script(words[-1]) == 'cyrillic' else 'male'}"
        surnames[words[-1]] = kind
        spans.append((at, at + len(words[-1]), kind))
    if surnames:  # later mentions without the form of address
        taken = sorted(spans)
        for found in re.finditer(rf"\b(?:{'|'.join(map(re.escape, surnames))})\b", text):
            if not any(a < found.end() and found.start() < b for a, b, _ in taken):
                spans.append((*found.span(), surnames[found[0]]))
    yield from sorted(spans)


def _valid_card(text: str) -> bool:
    """Whether a text holds the 13 to 19 digits of a card number, the last of which checks the others."""
    digits = [int(d) for d in text if d.isdecimal()]
    doubled = [d * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return 13 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The replacement of an entity; ``attempt`` tells how often it was drawn again."""
    drawn = int.from_bytes(hashlib.shake_256(b"\0".join((key, kind.encode(), str(attempt).encode(), value.encode()))).digest(2 * len(value) + 24), "big")

    def draw(n: int) -> int:
        nonlocal drawn
        drawn, found = divmod(drawn, n)
        return found

    def like(text: str) -> str:
        def one(c: str) -> str:
            if c.isdecimal():
                return "0123456789"[draw(10)]
            if c.isalpha():
                return "abcdefghijklmnopqrstuvwxyz"[draw(26)].upper() if c.isupper() else "abcdefghijklmnopqrstuvwxyz"[draw(26)]
            return c

        return "".join(map(one, text))

    if kind == "email":  # a reserved domain, so that no real mailbox is named
        return f"{like(value.split('@')[0])}{draw(10**6) if attempt or len(value.split('@')[0]) < 8 else ''}@example.org"
    if kind == "secret" and re.fullmatch(r"[0-9A-Fa-f]+", value):
        digits = "0123456789abcdef" if value == value.lower() else "0123456789ABCDEF" if value == value.upper() else "0123456789abcdefABCDEF"
        return "".join(digits[draw(len(digits))] for _ in value)
    if kind == "ip":
        return ".".join(str(1 + draw(254)) for _ in range(4))
    if kind == "access":
        return value[:4] + like(value[4:])
    if kind == "phone" and value[0] == "+":
        country = re.match(r"\+\d{1,3}(?=\D)|\+\d", value)[0]
        return country + like(value[len(country) :])
    if kind == "card":
        made = value[0] + like(value[1:])
        return next(m for d in "0123456789" if _valid_card(m := made[:-1] + d))
    if kind == "iban":
        rest = like(value[4:])
        # letters count as 10 to 35, and the whole number leaves 1 when divided by 97
        number = "".join(str(int(c, 36)) for c in f"{rest}{value[:2]}00" if c != " ")
        return f"{value[:2]}{98 - int(number) % 97:02}{rest}"
    part, _, gender = kind.partition("/")
    if part == "given":
        names = GIVEN_NAMES[_script(value), gender]
        name = names[draw(len(names))]
        return f"{name}-{_made_name(value, 'male', draw, attempt)}" if attempt else name
    if part == "surname":
        return _made_name(value, gender, draw, attempt)
    return like(value)


def _made_name(value: str, gender: str, draw: Callable[[int], int], attempt: int) -> str:
    """A capitalised name of syllables in the script of ``value``; longer at each attempt, so names never run out."""
    syllables = SYLLABLES[_script(value)]
    return "".join(syllables[draw(len(syllables))] for _ in range(3 + attempt)).capitalize() + ENDINGS[_script(value), gender]


def replace_entities(text: str, key: bytes, redrawn: dict[Entity, int]) -> str:
    """The text with each entity replaced."""
    made, at = [], 0
    for start, end, kind in entities(text):
        value = text[start:end]
        made += text[at:start], surrogate(key, kind, value, redrawn.get((kind, value), 0))
        at = end
    return "".join((*made, text[at:])) if made else text


def _hinted(texts: pa.Array) -> list[int]:
    return pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, _HINT), False)).to_pylist()


def find_entities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The distinct entities of each document: doc_id, kind, value."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in _hinted(batch.column(1)):
                text, doc_id = batch.column(1)[row].as_py(), batch.column(0)[row].as_py()
                found += {(doc_id, kind, text[a:b]) for a, b, kind in entities(text)}
            columns = zip(*found, strict=True) if found else ([], [], [])
            kinds = pa.int64(), pa.string(), pa.string()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "kind", "value"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(find, "doc_id bigint, kind string, value string")


def redrawn_entities(found: DataFrame, key: bytes) -> DataFrame:
    """The entities whose first surrogate is taken, with the attempt that gives each one of its own: kind, value, attempt."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [surrogate(key, *row.values()) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.string())], ["kind", "value", "attempt", "made"])

    now = found.select("kind", "value").distinct().withColumn("attempt", F.lit(0))
    while True:
        drawn = materialize(now.mapInArrow(draw, "kind string, value string, attempt int, made string"))
        family = F.split_part("kind", F.lit("/"), F.lit(1))
        real = drawn.select(family.alias("family"), F.col("value").alias("made")).distinct().withColumn("real", F.lit(True))
        first = drawn.groupBy(family.alias("family"), "made").agg(F.min(F.struct("attempt", "kind", "value")).alias("first"))
        owners = first.join(real, ["family", "made"], "left")
        checked = drawn.withColumn("family", family).join(owners, ["family", "made"])
        taken = F.coalesce("real", F.lit(False)) | (F.col("first") != F.struct("attempt", "kind", "value"))
        if checked.where(taken).isEmpty():
            return drawn.where("attempt > 0").select("kind", "value", "attempt")
        now = checked.select("kind", "value", (F.col("attempt") + taken.cast("int")).alias("attempt"))


def with_surrogates(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text", most_sent: int = MOST_SENT) -> DataFrame:
    """The documents with all entities in their texts replaced."""
    found = materialize(find_entities(docs, id_col, text_col))
    redrawn = materialize(redrawn_entities(found, key))
    sent: dict[Entity, int] = {}
    if redrawn.count() <= most_sent:
        sent = {(r.kind, r.value): r.attempt for r in redrawn.collect()}
        joined = docs.withColumn("_redrawn", F.lit(None).cast("array<struct<kind: string, value: string, attempt: int>>"))
    else:
        own = found.join(redrawn, ["kind", "value"]).groupBy(F.col("doc_id").alias("_owner"))
        own = own.agg(F.collect_list(F.struct("kind", "value", "attempt")).alias("_redrawn"))
        joined = docs.join(own, F.col(id_col).cast("long").eqNullSafe(F.col("_owner")), "left").drop("_owner")
    text_at = joined.columns.index(text_col)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, changed = batch.column(text_at), {}
            for row in _hinted(column):
                own = {(r["kind"], r["value"]): r["attempt"] for r in batch.column(len(batch.columns) - 1)[row].as_py() or ()}
                changed[row] = replace_entities(column[row].as_py(), key, own or sent)
            if changed:
                mask = [row in changed for row in range(len(column))]
                column = pc.replace_with_mask(column, pa.array(mask), pa.array(list(changed.values()), column.type))
            yield pa.RecordBatch.from_arrays([column if i == text_at else c for i, c in enumerate(batch.columns[:-1])], batch.schema.names[:-1])

    return joined.mapInArrow(replace, docs.schema)

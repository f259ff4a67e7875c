import re
from string import ascii_lowercase

from rsvpflow.llm import pii
from rsvpflow.llm.pii import assign_surrogates, replace_entities

#: All personal data here is made up for the test.
TEXTS = [
    (1, "Ask Mrs. Ada Long, ada.long@mail.example.com or +1 (286) 555-5136."), (2, "ADA: ada.long@mail.example.com!!"),
    (3, "10.0.0.7 4087441028983991 token = \"f0ddae3b09ae356cbefecdd3232fa5489bb400d6\""), (4, None), (5, ""),
    (6, "Clean text, 3 numbers: 12.5, 2024 and 1.2.3"), (7, "Госпожа Анна met Herr Klein"), (8, "10.0.0.7, 10.0.0.8"),
]


def test_replacements(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").selectExpr("*", "'x' AS entities", "1 AS row")
    got = {r["doc_id"]: (r["text"], r["n_entities"]) for r in replace_entities(docs, "key").collect()}
    assert {i: n for i, (_, n) in got.items()} == {1: 3, 2: 1, 3: 3, 4: 0, 5: 0, 6: 0, 7: 2, 8: 2}
    assert all(got[i][0] == dict(TEXTS)[i] for i in (4, 5, 6))
    for gone in ("ada.long", "555-5136", "10.0.0.7", "4087441028983991", "f0ddae3b", "Ada Long", "Анна", "Klein"):
        assert not any(gone in (t or "") for t, _ in got.values())
    one = re.fullmatch(r"Ask Mrs\. [A-Z][a-z]+ [A-Z][a-z]+, ([a-z]{3}\.[a-z]{4}@[a-z]{4}\.[a-z]{7}\.com) or \+\d \(\d{3}\) \d{3}-\d{4}\.", got[1][0])
    assert got[2][0] == f"ADA: {one[1]}!!"
    assert re.fullmatch(r'(\d+\.){3}\d+ \d{16} token = "[0-9a-f]{40}"', got[3][0])
    assert re.fullmatch(r"Госпожа [А-Я][а-я]+ met Herr [A-Z][a-z]+", got[7][0])
    assert got[8][0].split(", ")[0] == got[3][0].split(" ")[0] != got[8][0].split(", ")[1]
    assert replace_entities(docs.limit(0), "key").collect() == []


def cores(spark, kind, names):
    return spark.createDataFrame([(kind, n) for n in names], "kind string, core string")


def test_clashes_are_resolved(spark):
    names = [f"{a}{b}{c}" for a in "ABCDEFGHIJKLMNOPQRST" for b in "aeiou" for c in ("n", "rt", "lk", "st", "x", "m", "tt", "sch")]
    rows = assign_surrogates(cores(spark, "family", [*names, *names]), "key").collect()
    assert len(rows) == len(names) == len({r["surrogate"] for r in rows})
    assert not {r["surrogate"] for r in rows} & set(names)


def test_more_names_than_short_surrogates(spark, monkeypatch):
    """With two syllables there are 16 family names of four; the names are made up for the test."""
    monkeypatch.setitem(pii.SYLLABLES, "latin", ["ba", "den"])
    names = [f"K{a}{b}" for a in "aeiou" for b in "lmnrstvx"]
    for kind in ("family", "given f"):
        rows = assign_surrogates(cores(spark, kind, names), "key").collect()
        assert len({r["surrogate"] for r in rows}) == len(names)


def test_every_short_address_taken(spark):
    """All made-up addresses of two letters at one ending."""
    names = [f"{a}@{b}.io" for a in ascii_lowercase for b in ascii_lowercase]
    rows = assign_surrogates(cores(spark, "email", names), "key").collect()
    assert len(rows) == len(names) == len({r["surrogate"] for r in rows} - set(names))


#: Made-up data of each kind, with the look that its surrogate must have.
KINDS = {
    "(286) 555-5136": r"\(\d{3}\) \d{3}-\d{4}", "286-555-5136": r"\d{3}-\d{3}-\d{4}", "+49 30 5550 1234": r"\+4\d \d{2} \d{4} \d{4}",
    "sk_live_9aZ81kQw72LmX0pT": r"sk_live_[A-Za-z0-9]{16}", "q9TzB4kLm2Xc8VbN1sDf6GhJ3kLp0QwE": r"[A-Za-z0-9]{32}",
    "Dr. Ada Long": r"Dr\. [A-Z][a-z]+ [A-Z][a-z]+", "Frau Dr. Klein": r"Frau Dr\. [A-Z][a-z]+", "GB82 WEST 1234 5698 7654 32": r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d",
    "DE89370400440532013000": r"DE\d{20}", "2001:db8:85a3::8a2e:370:7334": r"[0-9a-f]{4}:[0-9a-f]{3}:[0-9a-f]{4}::[0-9a-f]{4}:\d{3}:\d{4}",
    "078-05-1120": r"\d{3}-\d{2}-\d{4}", "4087-4410-2898-3991": r"\d{4}-\d{4}-\d{4}-\d{4}",
}


def test_kinds_keep_their_look(spark):
    docs = spark.createDataFrame([(i, f"see <{text}>, ok") for i, text in enumerate(KINDS)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in replace_entities(docs, "key").collect()}
    for i, (text, look) in enumerate(KINDS.items()):
        assert got[i]["n_entities"] == 1 and re.fullmatch(f"see <{look}>, ok", got[i]["text"]) and text not in got[i]["text"], (text, got[i])


def test_clean_texts_stay(spark):
    texts = ["at 12:30:45 on 2024-05-06", "std::string a::b", "ISO 9001-2015 and 100 200 3000", "version 1.2.3.4.5", "Doctor Who, Drive 5", "x" * 300_000, "7" * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: (r["text"], r["n_entities"]) for r in replace_entities(docs, "key").collect()} == {i: (t, 0) for i, t in enumerate(texts)}


def test_one_entity_in_many_spellings(spark):
    """Made-up mentions of one person, and of another with the same family name."""
    texts = ["Mr. John Smith|Mr. Smith|Mrs. Smith|Mr. Paul Smith", "+1 (286) 555-5136|286-555-5136|(286) 555-5136", "Ada@Example.com|ada@example.com|ADA@EXAMPLE.COM"]
    docs = spark.createDataFrame([*enumerate(texts), *enumerate(texts)], "doc_id long, text string")
    rows = replace_entities(docs, "key").collect()
    got = {r["doc_id"]: r["text"].split("|") for r in rows}
    assert len(rows) == 6 and len({r["text"] for r in rows}) == 3
    names = [mention.split(" ") for mention in got[0]]
    assert len({n[-1] for n in names}) == 1 and names[0][1] != names[3][1] and [n[0] for n in names] == ["Mr.", "Mr.", "Mrs.", "Mr."]
    assert len({re.sub(r"\D", "", mention)[-10:] for mention in got[1]}) == 1 and got[1][0].startswith("+1 (")
    assert got[2][0] == got[2][1] == got[2][2].lower() != "ada@example.com" and got[2][2].isupper()

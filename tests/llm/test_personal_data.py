import re

from pyspark.sql import functions as F

from roomcast.llm import personal_data

from .corpus import ODD, SCHEMA, passage, rows

# All personal data here is made up for the test.
TEXTS = [
    "mail a.b+c@mail.example.com, x@y z@w..q a@b.c._d@e.f", "ip 10.0.0.255 10.0.0.256 1.2.3.4.5.6.7.8 001.02.3.0004 1.2.3",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112 79927398713 4111111111111111 0 5--37", "call +1 (988) 555-2485, +12 345 or +1 (222) 333-4444.)",
    "é" * 5 + " ü@x.y 4111 1111  1111 1111\n+999999999999999 +1234567890123456", "+1 555.555.5555 1.1.1.1@x.com", "7" * 4000 + "." * 3000 + "a." * 2000,
]


def plain_known(text):
    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(x) <= 255 for x in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m, d: 14 <= len(d) <= 19 and luhn(d)),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 10 <= len(d) <= 15)]
    return [(k, a, b) for a, _, k, b in sorted(
        (m.start(), i, k, m.end()) for i, (k, p, ok) in enumerate(kinds) for m in re.finditer(p, text)
        if ok(m[0], re.sub("[^0-9]", "", m[0])))]


def test_known_forms_match_plain_search(spark):
    data = rows(ODD + TEXTS)
    got = personal_data.find_personal_data(spark.createDataFrame(data, SCHEMA).withColumnRenamed("lang", "known"))
    assert {r.doc_id: [tuple(s) for s in r.entities if s.kind != "id"] for r in got.collect()} == {
        r[0]: plain_known(r[1] or "") for r in data}


def test_contexts_find_unseen_identifiers(spark):
    texts = [f"{passage(i, 9)} Contact: someone{i}@mail.example.com {passage(i, 5)}" for i in range(30)]
    texts += [f"{passage(i, 9)} contact: ID-{i}77 {passage(i, 5)} room {i}" for i in range(12)]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    assert personal_data.learn_cues(docs) == ["contact:"]
    got = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.entities] for r in personal_data.find_personal_data(docs).collect()}
    assert got == {i: [f"someone{i}@mail.example.com" if i < 30 else f"ID-{i - 30}77"] for i in range(42)}
    assert personal_data.find_personal_data(docs.limit(0)).collect() == []


def test_rare_cues_count_however_many_common_words_stand_before_entities(spark):
    common = ["".join(chr(97 + i // 26 ** k % 26) for k in range(3)) for i in range(1100)]
    texts = [" ".join(f"{w} {w}{i}@mail.example.com" for w in common[a:a + 50]) for i in range(7) for a in range(0, 1100, 50)]
    texts += [" ".join(common)] * 30
    texts += [f"Ticket: someone{i}@mail.example.com" for i in range(6)] + ["ticket: T-77 is open", "TICKET:  T-78"]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    got = personal_data.find_personal_data(docs).where(f"doc_id >= {len(texts) - 2}").collect()
    assert sorted(texts[r.doc_id][s.start:s.end] for r in got for s in r.entities) == ["T-77", "T-78"]
    assert personal_data.learn_cues(docs) == ["ticket:"]


def test_long_and_distant_cues_count(spark):
    for cue, gap in (("contact-" * 8 + ":", " "), ("contact:", " " * 60), ("contact:", "\n" * 200)):
        texts = [f"{passage(i, 9)} {cue}{gap}someone{i}@mail.example.com" for i in range(30)] + [f"{cue}{gap}ID-{i}77 é" for i in range(8)]
        docs = spark.createDataFrame(rows(texts), SCHEMA)
        got = personal_data.find_personal_data(docs).where("doc_id >= 30").collect()
        assert sorted(texts[r.doc_id][s.start:s.end] for r in got for s in r.entities) == [f"ID-{i}77" for i in range(8)]


def test_finds_suggest_further_cues(spark):
    """No known entity follows badge: or desk7:, whose identifiers look like those after contact:."""
    texts = [f"{passage(i, 9)} contact: someone{i}@mail.example.com" for i in range(30)]
    texts += [f"contact: ID-{i}77 {passage(i, 5)} room {i} of ours" for i in range(12)]
    texts += [f"{passage(i, 4)} badge: ID-{i}5 and gate {i}" for i in range(10)] + [f"desk{i}: XY-{i}5 here" for i in range(9)]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    assert personal_data.learn_cues(docs) == ["badge:", "contact:", "desk0:"]
    got = personal_data.find_personal_data(docs).where("doc_id >= 42").collect()
    assert [[texts[r.doc_id][s.start:s.end] for s in r.entities] for r in sorted(got, key=lambda r: r.doc_id)] == [
        [f"ID-{i}5"] for i in range(10)] + [[f"XY-{i}5"] for i in range(9)]


def test_words_before_entities_are_whole(spark):
    text = "a@b.c x@y.z;mail 1.2.3.4 at  5.6.7.8,9.9.9.9 no1.1.1.1"
    found = spark.createDataFrame([(text,)], "text string").select(
        personal_data._words_before(F.col("text"), personal_data.known_entities(F.col("text"))).alias("cues")).first()
    assert list(found.cues) == ["", "", "", "at", "", ""]

import re

from roomcast.llm import decontaminate

from .corpus import ODD, SCHEMA, passage, rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_hits(text, items, window=13):
    words, hit, found = words_of(text), set(), set()
    for item, passage_text in items:
        want = words_of(passage_text)
        n = min(window, len(want))
        for k in range(len(want) - n + 1) if n else ():
            for i in range(len(words) - n + 1):
                if words[i:i + n] == want[k:k + n]:
                    hit.update(range(i, i + n))
                    found |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(found)


ITEMS = [(3, passage(1, 30)), (12, passage(2, 13)), (4, "Short ITEM, of five words"), (5, ""), (6, None),
         (7, passage(1, 20)), (None, passage(3, 14)), (3, "solo")]


def sample():
    a, b = passage(1, 30), passage(2, 13)
    return list(ODD) + [
        f"{passage(9, 40)} {a.upper()} {passage(8, 5)}", a.replace(" ", "-"), a[:60], f"{b} {b}", passage(3, 14),
        "short item of five words", f"x short item of five words solo {passage(7, 400)}", " ".join(a.split()[5:19]), "solo"]


def compare(spark, benchmark):
    data = rows(sample())
    docs = spark.createDataFrame(data, SCHEMA).withColumnRenamed("lang", "runs_0")
    got = decontaminate.benchmark_hits(docs, benchmark).collect()
    assert {r.doc_id: (r.hits.n_words, r.hits.n_hit, r.hits["items"]) for r in got} == {
        r[0]: plain_hits(r[1], ITEMS) for r in data}


def test_hits_match_plain_search(spark):
    compare(spark, spark.createDataFrame(ITEMS, "item_id long, text string"))


def test_large_benchmarks_are_scanned_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 100)
    compare(spark, spark.createDataFrame(ITEMS, "item_id long, text string"))


def test_a_text_shorter_than_the_window_has_no_hits(spark):
    docs = spark.createDataFrame(rows([passage(1, 8)]), SCHEMA).coalesce(1)
    hits = decontaminate.benchmark_hits(docs, spark.createDataFrame(ITEMS[:1], "item_id long, text string")).first().hits
    assert (hits.n_words, hits.n_hit, hits["items"]) == (8, 0, [])


def test_contaminated_documents_go(spark):
    data = rows(sample())
    docs = spark.createDataFrame(data, SCHEMA)
    kept = decontaminate.drop_contaminated(docs, spark.createDataFrame(ITEMS, "item_id long, text string"))
    hits = {r[0]: plain_hits(r[1], ITEMS) for r in data}
    assert {r.doc_id for r in kept.collect()} == {i for i, (n, hit, _) in hits.items() if not hit or 20 * hit < n}
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.drop_contaminated(docs, none).count() == len(data)
    assert decontaminate.drop_contaminated(docs.limit(0), none).count() == 0

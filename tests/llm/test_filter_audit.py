import re
from itertools import permutations

from sponsorlab.llm import filter_audit
from tests.llm.conftest import prose

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
LABELS = "doc_id long, quality int, toxic int, text string, part string"


def failures(rows):
    """Names of the filters that each (doc_id, text) fails, from plain Python."""
    out = []
    for n, (doc_id, text) in enumerate(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        same = [(i is None, i or 0, m) for m, (i, other) in enumerate(rows) if (other or "") == text]
        checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search(r"[#$%&*|]", text) is not None,
                  "E": min(same) != (doc_id is None, doc_id or 0, n)}
        out.append({name for name, fails in checks.items() if fails})
    return out


def plain_audit(failed, good, toxic):
    """Run every order of the filters one after another over all documents."""
    out = {}
    for order in permutations("ABCDE"):
        left, gone = set(range(len(failed))), set()
        for step, name in enumerate(order, 1):
            removed = {d for d in left if name in failed[d]}
            redundant = sum(name in failed[d] for d in gone)
            left, gone = left - removed, gone | removed
            out["".join(order), step] = [len(left), len(removed), redundant, sum(f == {name} for f in failed),
                                         len(removed & good), len(removed & toxic)]
    shapley = {name: sum(row[1] for (order, step), row in out.items() if order[step - 1] == name) for name in "ABCDE"}
    return {(order, step): [*row, shapley[order[step - 1]]] for (order, step), row in out.items()}


def test_all_orders_match_running_the_filters(spark, make_docs):
    texts = [None, "", " \n", prose(1, 250), prose(1, 250), prose(1, 250), prose(2, 300) + " 5 $", "same " * 300,
             "LOUD " + prose(3, 230).upper(), prose(4, 20), prose(4, 20), "a | b", prose(5, 20_000), "word " * 250 + "#", "A " * 199]
    rows = [*enumerate(texts), (None, texts[3]), (None, "no id")]
    labels = [(3, 1, 0), (4, 1, 1), (6, 0, 1), (7, None, 1), (9, 1, None), (9, 1, None), (99, 1, 1)]
    cells = filter_audit.failure_cells(
        make_docs(rows), spark.createDataFrame([(*r, "x", "y") for r in labels], LABELS))
    result = filter_audit.audit_filters(cells, "ABCDE").collect()
    expected = plain_audit(failures(rows), {3, 4, 9}, {4, 6, 7})
    assert {r.part for r in result} == {""} and len(result) == len(expected) == 600
    for r in result:
        assert [r[c] for c in COLUMNS] == expected[r.filter_order, r.step], (r, expected[r.filter_order, r.step])
        assert r.filter == r.filter_order[r.step - 1]


def test_originals_are_found_across_parts(spark):
    text = prose(6, 220)
    docs = spark.createDataFrame([(5, text, "en"), (2, text, "de"), (7, text, None), (8, prose(7, 220), "")],
                                 "doc_id long, text string, lang string")
    cells = filter_audit.failure_cells(docs, spark.createDataFrame([], LABELS))
    first = {r.part: r for r in filter_audit.audit_filters(cells, "ABCDE").filter("filter_order = 'EABCD' and step = 1").collect()}
    assert {part: (r.kept, r.removed) for part, r in first.items()} == {"en": (0, 1), "de": (1, 0), "": (1, 1)}
    empty = filter_audit.failure_cells(docs.limit(0), spark.createDataFrame([], LABELS))
    assert filter_audit.audit_filters(empty, "ABCDE").collect() == []

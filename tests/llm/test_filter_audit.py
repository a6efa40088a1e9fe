"""The filter audit against plain Python, one order after the other. All texts are invented."""

import re
from collections import Counter
from itertools import permutations

from ridegrid.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(docs, labels):
    texts = {i: text or "" for i, text, _ in docs}
    fails = {}
    for i, text in texts.items():
        words = WORD.findall(text)
        fails[i] = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(j < i and other == text for j, other in texts.items()),
        }
    out, removals = {}, Counter()
    for part in {source or "" for _, _, source in docs}:
        ids = [i for i, _, source in docs if (source or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = set(ids)
            for step, letter in enumerate(order, 1):
                here = {i for i in left if fails[i][letter]}
                failing = {i for i in ids if fails[i][letter]}
                alone = sum(sum(fails[i].values()) == 1 for i in failing)
                redundant = len(failing - left)
                left -= here
                removals[part, letter] += len(here)
                lost = [sum(labels.get(i, (0, 0))[k] == 1 for i in here) for k in (0, 1)]
                out[part, order, step] = (len(left), len(here), redundant, alone, *lost)
    return {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_equals_applying_every_order(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    docs = [
        (1, plain, "a"), (2, plain, "b"), (3, plain, None), (4, None, "a"), (5, "", "b"), (6, "short text", "a"),
        (7, "SHOUTING " * 60, "a"), (8, "SHOUTING " * 60, "a"), (9, plain + " 100%", "b"), (10, "x\ty\n" * 40, ""),
        (11, plain.title(), "b"), (12, plain + " É", "b"), (13, "a|b " + "long " * 30_000, "a"), (14, plain + " ", "a"),
        (15, " ".join("abcdefghijklmnopqrstuvwxyz") + " " + "a " * 14, "a"), (16, "A" + "b" * 19, "a"), (17, "É" * 20, "a"),
    ]
    labels = [(1, 1, 0), (2, 1, 1), (7, 0, 1), (8, None, 1), (9, 1, None), (99, 1, 1)]
    given = spark.createDataFrame([(*d, 0, "clash") for d in docs], "doc_id long, text string, source string, toxic int, hash string")
    marked = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.audit(given.union(given.where("doc_id = 8")), marked).collect()
    want = expected(docs, {i: rest for i, *rest in labels})
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want
    assert len(got) == len(want) == 3 * 120 * 5
    assert filter_audit.audit(given.where("false"), marked).count() == 0

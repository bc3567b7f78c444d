import random
import re

from crashsift.llm.licence_rules import KEYWORDS, rules
from crashsift.llm.licences import PHRASES, licence_detections, licence_scan

LOREM = "mit apache license cc by gnu general public License, the-MIT É.license 3 \n Licensed under".split(" ")
TEXTS = [
    None,
    "",
    " .,- ",
    "Licensed under the Apache License, Version 2.0.",
    "Apache\nLicense; apache license",
    "Licensed under CC BY-NC 4.0.",
    "SPDX-License-Identifier: MIT",
    "This is the GNU General Public License, version 3.",
    "mit der license",
    "mit license " * 3000,
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this",
] + [" ".join(random.Random(i).choices(LOREM, k=60)) for i in range(30)]


def places_by_hand(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_fixed_phrases_match_a_word_by_word_search(spark, documents, stored):
    rows = {r.doc_id: r for r in licence_scan(spark, stored(documents=documents(TEXTS))).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == places_by_hand(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert rows[3].labels == "apache,apache-2.0"
    assert rows[5].labels == "cc-by,cc-by-nc,cc-by-nc-4.0"
    assert rows[6].labels == "mit" and rows[6].n_base == 0
    assert rows[7].labels == "gpl,gpl-3.0"
    assert rows[8].labels == "" and rows[8].score == 0
    assert rows[10].labels == "mit"


def test_a_contained_detection_of_no_better_priority_is_dropped(documents):
    row = licence_detections(documents(["x Apache License 2.0 y Apache License"])).first()
    assert [(d.label, d.start, d.length) for d in row.detections] == [("apache-2.0", 3, 18), ("apache", 24, 14)]


def test_signatures():
    signatures = rules()
    assert len(signatures) > 200
    for r in signatures:
        plain = r.pattern.replace("[sc]", "s")
        assert re.search("|".join(KEYWORDS), plain), r
        assert r.opening, r


def test_no_documents(documents):
    assert licence_detections(documents([])).count() == 0

"""Identifiers against Python's regular expressions, and terms that give entities away.

All addresses and numbers are made up for the tests.
"""

import math
import random
import re
import time

from pyspark.sql import functions as F

from cardlift.llm import personal_data
from tests.llm.corpus import ODD_TEXTS, documents, text

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, digits[::-1]))) % 10 == 0


def brute(t: str | None) -> str:
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, t or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")), "card": 12 <= len(digits) <= 19 and luhn(digits or "1"), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x for _, _, x in sorted(found))


def spans_of(df) -> dict:
    return {r.doc_id: r.s for r in df.select("doc_id", personal_data.listed(F.col("spans")).alias("s")).collect()}


def test_identifiers_equal_plain_patterns(spark):
    rng = random.Random(8)
    parts = ["a.b@x.org", "a@b.c_d@e.f", "@", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "001.02.3.255", "4242 4242-4242 4242", "4242424242424242", "4-2  1", "+1 (743) 555-3824", "+12", "é", "\U0001f600", " ", ".", "-", "+", "7", "0", "x", "a@b", "\n"]
    texts = [*ODD_TEXTS, "1" * 30000, "a" * 30000, "a@" + "b." * 20000 + "c", "1-" * 20000, *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500))]
    found = spans_of(personal_data.find_personal_data(documents(spark, texts)))
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        assert ",".join(x for x in found[i].split(",") if not x.startswith("term")) == brute(t), t


def test_revealing_terms_and_sanitizing(spark):
    rng = random.Random(9)
    texts = [f"{text(i, 20)} ask Zanthor at z@x.org or the {text(i + 50, 10)}" for i in range(5)] + [f"{text(i, 20)} the at or ask {text(rng.random(), 5)}" for i in range(100, 180)]
    texts += [texts[0]] * 4 + [None, "mail q@x.org"]
    found = spans_of(personal_data.find_personal_data(documents(spark, texts)))
    for i in range(5):
        at = texts[i].index("Zanthor")
        assert found[i] == f"term:{at}:{at + 7},{brute(texts[i])}"
    assert all(found[i] == "" for i in range(5, 85))
    clean = {r.doc_id: r for r in personal_data.sanitize(documents(spark, texts, clash=False)).collect()}
    assert clean[0].text == texts[0].replace("Zanthor", "[TERM]").replace("z@x.org", "[EMAIL]") and clean[0].n_chars == len(clean[0].text)
    assert clean[30].text == texts[30] and clean[89].text is None and clean[90].text == "mail [EMAIL]"
    assert personal_data.sanitize(documents(spark, [])).count() == 0


def test_terms_far_from_the_entity(spark):
    # Made-up name and address, many words apart, and the name again later in the text.
    texts = [f"Zanthor, {text(i, 50)} z@x.org {text(i + 50, 50)} so Zanthor." for i in range(12)] + [text(i, 60) for i in range(100, 180)]
    texts += [f"{text(i, 50)} {text(i + 50, 50)}" for i in range(12)]  # the other words stand without the address too
    texts.append(f"{text(200, 20)} (Zanthor) {text(201, 20)}")  # without the address
    clean = {r.doc_id: r.text for r in personal_data.sanitize(documents(spark, texts, clash=False)).collect()}
    for i, t in enumerate(texts):
        assert clean[i] == t.replace("Zanthor", "[TERM]").replace("z@x.org", "[EMAIL]").replace(" so ", " [TERM] ")


def test_an_entity_in_every_text_gives_nothing_away(spark):
    texts = [f"{text(i, 5)} Zanthor z@x.org" for i in range(4)]  # made-up name and address
    assert all(s == brute(texts[i]) for i, s in spans_of(personal_data.find_personal_data(documents(spark, texts))).items())


def brute_revealing(texts: list[str]) -> set[str]:
    """Terms whose pointwise mutual information with an entity reaches the threshold, counted text by text."""
    held = []
    for t in set(texts):
        spans = [tuple(map(int, x.split(":")[1:])) for x in brute(t).split(",") if x]
        blank = "".join(" " if any(a <= i < b for a, b in spans) else c for i, c in enumerate(t))
        held.append(({t[a:b] for a, b in spans}, {w for w in re.findall(r"\w+", blank) if re.search(r"[^\W\d_]", w)}))
    n, found = len(held), set()
    for entity in set().union(*(e for e, _ in held)):
        having = [w for e, w in held if entity in e]
        for term in set().union(*having):
            both, alone = sum(term in w for w in having), sum(term in w for _, w in held)
            if 3 <= both and len(having) < n and math.log2(n * both / (alone * len(having))) >= 0.9 * math.log2(n / len(having)):
                found.add(term)
    return found


def revealing(spark, texts: list[str]) -> set[str]:
    df = documents(spark, texts).select(F.xxhash64("text").alias("text_key"), "text", personal_data.identifiers(F.col("text")).alias("direct"))
    return {r.term for r in personal_data.revealing_terms(df).collect()}


def test_revealing_terms_equal_counting(spark):
    rng = random.Random(4)
    names, addresses = text(1, 60).split(), [f"u{i}@x.org" for i in range(12)]  # made up
    texts = [" ".join([*rng.sample(names[: rng.choice([8, 60])], 6), *rng.sample(addresses, rng.randrange(3))]) for _ in range(120)]
    texts += [f"{t} {rng.choice(names)}" for t in texts[:40]] + texts[:10]
    for i in range(12):
        texts += [f"Only{i} {rng.choice(names)} {addresses[i]} {k}" for k in range(rng.randrange(5))]
    expected = brute_revealing(texts)
    assert revealing(spark, texts) == expected and len(expected) > 3


def test_long_lists_of_addresses(spark):
    listing = " ".join(f"m{i}@list.org" for i in range(5000))  # made-up addresses
    texts = [f"{text(i, 30)} Directory {listing} {text(i + 9, 300)}" for i in range(3)] + [text(i, 60) for i in range(100, 130)]
    started = time.monotonic()
    rows = personal_data.sanitize(documents(spark, texts, clash=False)).collect()
    assert time.monotonic() - started < 300  # pairing every address with every word would take far longer
    assert all("@" not in r.text and "[TERM]" in r.text for r in rows if r.doc_id < 3)


def test_columns_with_names_used_inside(spark):
    df = spark.createDataFrame([(1, "a@b.org", "x", "y", "z")], "doc_id long, text string, revealing string, terms_of string, term string")
    assert tuple(personal_data.sanitize(df).first()) == (1, "[EMAIL]", "x", "y", "z")

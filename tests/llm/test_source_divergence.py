"""Source divergence against counting in plain Python."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cardlift.llm import perfect_hash, source_divergence
from tests.llm.corpus import ODD_TEXTS, text


def brute_divergence(rows, least=3, top=200):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    found, holders = defaultdict(Counter), defaultdict(Counter)
    for t, lang, source in ((t or "", lang or "", source or "") for t, lang, source in rows):
        words = [w.translate(lower) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t)]
        found[lang, source].update(words)
        holders[lang].update(set(words))
    out = []
    for lang, source in found:
        kept = [t for t, n in holders[lang].items() if n >= least]
        sources = [s for one, s in found if one == lang]
        usual = sum((found[lang, s] for s in sources), Counter())

        def share(counts, term):
            return 1 + 10**9 * (counts[term] + 1) // (sum(counts[k] for k in kept) + len(kept))

        def distance(term, q):
            p, q = share(found[lang, source], term), share(q, term)
            return (p - q) ** 2 // q if p > q or q is not usual else -1

        pairs = [(-sum(distance(t, found[lang, s]) for t in kept), s.encode()) for s in sources if s != source]
        terms = [(-distance(t, usual), t.encode()) for t in kept if found[lang, source][t] and share(found[lang, source], t) > share(usual, t)]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out += [(lang, source, part, item.decode(), -value, rank + 1) for rank, (value, item) in enumerate(items)]
    return sorted(out)


def corpus():
    rows = [(text(i % 9, 30 + i) + " Éa ß-x İstanbul A_B", ["en", "de", None][i % 3], f"s{i % 4}") for i in range(60)]
    return rows + [(t, "en", "odd") for t in ODD_TEXTS] + [(None, "xx", None), ("solo words", "xx", "b"), ("solo", "a\nb", "c"), ("solo", "a\nb", "d"), ("solo", "a\nb", "c")]


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, slot int, n string").repartition(5)


def test_equals_counting(spark):
    found = source_divergence.divergence(frame(spark, corpus()))
    assert sorted(map(tuple, found.collect())) == brute_divergence(corpus())


def test_several_passes_shards_and_blocks(spark, monkeypatch):
    for name, value in (("SHARD_TERMS", 16), ("BROADCAST_BYTES", 1000), ("BLOCK_CELLS", 40), ("MOST_COUNTERS", 64)):
        monkeypatch.setattr(source_divergence, name, value)
    found = source_divergence.divergence(frame(spark, corpus()), top=7)
    assert sorted(map(tuple, found.collect())) == brute_divergence(corpus(), top=7)


def test_empty_table(spark):
    assert source_divergence.divergence(frame(spark, [])).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 63, 5000])
def test_perfect_hash_has_no_gap(n):
    keys = np.random.default_rng(n).integers(0, 2**63, n, dtype=np.uint64)
    levels = perfect_hash.build(keys)
    assert sorted(perfect_hash.slots(levels, keys)) == list(range(n))
    others = perfect_hash.slots(levels, keys + np.uint64(1))
    assert ((others >= -1) & (others < max(n, 1))).all()

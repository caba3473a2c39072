"""The divergence of sources against plain sums over all terms, on documents made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from duesledger.llm.source_divergence import source_divergence

LOWER = {c: c + 32 for c in range(65, 91)}


def by_plain_sums(rows, least_documents=10, top_terms=10):
    counts, found_in = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        words = Counter(w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
        counts[lang or "", source or ""].update(words)
        found_in[lang or ""].update(set(words))
    result = set()
    for lang, source in counts:
        kept = [t for t, n in found_in[lang].items() if n >= least_documents]
        sources = {s: c for (other, s), c in counts.items() if other == lang}
        whole = sum(sources.values(), Counter())

        def share(tally, term):
            return 1 + 10**9 * (tally[term] + 2) // (sum(tally[t] for t in kept) + 2 * len(kept))

        def ranked(part, values):
            order = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))
            return {(lang, source, part, item, value, i) for i, (item, value) in enumerate(order, 1)}

        mine = {t: share(counts[lang, source], t) for t in kept}
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        result |= ranked("pair", {s: sum(apart(mine[t], share(c, t)) for t in kept) for s, c in sources.items() if s != source})
        terms = {t: apart(mine[t], share(whole, t)) for t in kept if counts[lang, source][t] and mine[t] > share(whole, t)}
        result |= {r for r in ranked("term", terms) if r[5] <= top_terms}
    return result


def test_values_equal_plain_sums(spark):
    rng = random.Random(6)
    words = ["the", "Übung", "übung", "x-ray", "É", "don't", "a_b", "日本"] + [a + b for a in "bdfgklm" for b in ("a", "e", "io")]
    rows = []
    for i in range(260):
        source = rng.choice(["a", "b", "ab", None, "é"])
        own = words[:: 1 + len(source or "")]
        rows.append((i, " ".join(rng.choices(own, k=rng.randint(0, 15))), rng.choice(["en", "de", None]), source))
    # Copies of one text in several sources, repeated rows, and a language with too few documents for any term.
    rows += [(300 + i, "the same Text here", "en", "ab"[i % 2]) for i in range(40)] + rows[:9]
    rows += [(400, "one", "fr", "a"), (401, None, "fr", "b"), (402, "", "fr", ""), (403, "only source", "nl", "a"), (404, "word " * 60_000, "en", "long")]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, source string, term string")
    found = [tuple(r) for r in source_divergence(documents).collect()]
    assert len(found) == len(set(found)) and set(found) == by_plain_sums(rows)
    assert source_divergence(documents.limit(0)).count() == 0

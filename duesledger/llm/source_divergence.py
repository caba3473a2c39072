"""How far the sources of a corpus differ in their words, per language.

Copies of a text would be cut into words again and again, so equal texts of a
language are first collapsed to one row that says how often each source has
them. Each different text is then cut into words once, and its counts are added
with these weights. Sources are compared on the words that both have; what words
missing from one or both sides add follows from how many words each source has
of each count, so no source is filled up with zeros.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duesledger.plans.storage import store_once

#: Shares are whole numbers of a billionth.
SCALE = 1_000_000_000
#: UTF-8 bytes of words: A to Z lower-cased, a to z and all characters beyond ASCII; all others part words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Word counts are passed on when a task holds this many.
HELD_COUNTS = 400_000


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences ``n`` and ``documents`` of each word per language and source, from texts and how often each source has them."""
    counts: defaultdict[tuple[str, str], defaultdict[bytes, int]] = defaultdict(lambda: defaultdict(int))
    found_in: defaultdict[tuple[str, str], defaultdict[bytes, int]] = defaultdict(lambda: defaultdict(int))

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), tally in counts.items():
            documents = found_in[lang, source]
            size = len(tally)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * size, pa.string()),
                    pa.array([source] * size, pa.string()),
                    pa.array(list(tally), pa.binary()).cast(pa.string()),
                    pa.array(list(tally.values()), pa.int64()),
                    pa.array([documents[word] for word in tally], pa.int64()),
                ],
                ["lang", "source", "term", "n", "documents"],
            )
        counts.clear()
        found_in.clear()

    held = 0
    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        for lang, text, copies in zip(batch["lang"].to_pylist(), texts, batch["copies"].to_pylist()):
            words = Counter(text.as_py().translate(WORD_BYTES).split())
            for copy in copies:
                tally, documents, times = counts[lang, copy["source"]], found_in[lang, copy["source"]], copy["times"]
                held -= len(tally)
                for word, n in words.items():
                    tally[word] += n * times
                    documents[word] += times
                held += len(tally)
                if held > HELD_COUNTS:
                    yield from flush()
                    held = 0
    yield from flush()


def word_counts(documents: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, occurrences ``n`` and the number of ``documents`` with the term.

    Terms are runs of letters a to z and of characters beyond ASCII, with A to Z
    lower-cased. NULL ``lang``, ``source`` and ``text`` are empty. Repeated rows count each time.
    """
    rows = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]).withColumns(
        {"hash": F.xxhash64("text"), "hash2": F.xxhash64(F.lit(1), "text")}
    )
    text = ("lang", "hash", "hash2")
    copies = (
        rows.groupBy(*text, "source")
        .agg(F.count("*").alias("times"))
        .groupBy(*text)
        .agg(F.collect_list(F.struct("source", "times")).alias("copies"))
    )
    # Copies of a text are dropped before the shuffle too.
    texts = rows.groupBy(*text).agg(F.first("text").alias("text")).join(copies, list(text))
    counted = texts.select("lang", "text", "copies").mapInArrow(
        _word_counts, "lang string, source string, term string, n long, documents long"
    )
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths, at least 1. Decimals keep it exact for any count."""
    whole = lambda c: c.cast("decimal(20,0)")
    return F.call_function("div", (whole(n) + 2) * F.lit(SCALE).cast("decimal(10,0)"), whole(total) + 2 * whole(terms)) + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _common_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the terms that two sources both have add to their distance, beyond :func:`_missing_terms`.

    A row is one term with the number ``no``, share ``p`` and missing term's share ``p0`` of each source that has it.
    """
    distance = lambda p, q: (p - q) ** 2 // (p + q)
    for batch in batches:
        sizes = np.diff(batch["sources"].offsets.to_numpy())
        term = np.repeat(np.arange(len(sizes)), sizes)
        no, p, p0 = (batch["sources"].flatten().field(name).to_numpy() for name in ("no", "p", "p0"))
        # The sources of a term stand side by side: each is compared with those 1, 2, ... places further.
        for step in range(1, sizes.max(initial=0)):
            i = np.flatnonzero(term[step:] == term[:-step])
            j = i + step
            more = distance(p[i], p[j]) - distance(p[i], p0[j]) - distance(p0[i], p[j]) + distance(p0[i], p0[j])
            sums = pd.DataFrame({"no": no[i], "other_no": no[j], "more": more}).groupby(["no", "other_no"], as_index=False).sum()
            yield pa.RecordBatch.from_pandas(sums, preserve_index=False)


def _missing_terms(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Per ordered pair of a language's sources, the distance if no term were in both, as far as the first one's terms add to it.

    Terms with the same share count together, so this takes few rows however large the vocabulary is.
    """
    one = groups.select("lang", "no", "p0", "terms")
    other = groups.select("lang", F.col("no").alias("other_no"), F.col("p0").alias("other_p0"))
    alike = shares.groupBy(F.col("no").alias("of_no"), "p").agg(F.count("*").alias("alike"))
    both_lack = _distance(F.col("p0"), F.col("other_p0"))
    pairs = one.join(other, "lang").filter("no != other_no").withColumn("both_lack", both_lack)
    more = F.sum(F.col("alike") * (_distance(F.col("p"), F.col("other_p0")) - F.col("both_lack")))
    terms = pairs.join(alike, F.col("no") == F.col("of_no")).groupBy("no", "other_no").agg(more.alias("more"))
    # All terms as if both lacked them, counted for one of the two directions.
    return terms.union(pairs.filter("no < other_no").select("no", "other_no", F.col("terms") * F.col("both_lack")))


def source_divergence(documents: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """How far each source's words are from those of every other source of its language, and which words set it apart.

    A language keeps the terms (see :func:`word_counts`) of at least
    ``least_documents`` documents. With V such terms, of which a source has N in
    all, a term that it has n times gets the share 1 + floor(10^9 (n + 2) / (N + 2 V)).
    Two shares p and q are floor((p - q)^2 / (p + q)) apart. Rows by ``part``:

    - ``pair``: ``item`` is another source and ``value`` the distance over all kept terms;
    - ``term``: ``item`` is one of the ``top_terms`` terms that the source uses more than its language as a whole.

    ``rank`` orders the rows of a ``lang``, ``source`` and ``part`` by falling value,
    then by item. The pairs of a language grow with the square of its sources.
    An empty table gives no rows.
    """
    kept = store_once(
        word_counts(documents)
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .filter(F.col("documents") >= least_documents)
        .drop("documents")
    )
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    counted = kept.select("lang", "term", "lang_n", F.inline("sources"))
    totals = counted.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    every = documents.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")).distinct()
    # One row per source of a language: few, as all their pairs are returned.
    groups = store_once(
        every.join(languages, "lang", "left")
        .join(totals, ["lang", "source"], "left")
        .withColumns({c: F.coalesce(c, F.lit(0)) for c in ("terms", "lang_total", "total")})
        .withColumn("p0", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1))
        .withColumn("no", F.row_number().over(Window.orderBy("lang", "source")))
    )
    shares = counted.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "no", "p0",
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
    )

    holders = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("no", "p", "p0"))).alias("sources"))
    common = holders.select("sources").mapInArrow(_common_terms, "no int, other_no int, more long")
    ways = common.union(_missing_terms(shares, groups))
    ways = ways.groupBy("no", "other_no").agg(F.sum("more").alias("more"))
    both = ways.union(ways.select("other_no", "no", "more")).groupBy("no", "other_no").agg(F.sum("more").alias("value"))
    names = groups.select(F.col("no").alias("other_no"), F.col("source").alias("item"))
    pairs = both.join(groups.select("no", "lang", "source"), "no").join(names, "other_no")
    apart = shares.filter("p > q").select("lang", "source", F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked(pairs, "pair").union(ranked(apart, "term").filter(F.col("rank") <= top_terms))

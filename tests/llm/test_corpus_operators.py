"""The corpus operators against brute-force versions, on small rows made up for each test."""

from __future__ import annotations

import json
import math
import random
import re
import string
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from duesledger.llm import pseudonyms, similarity_join
from duesledger.llm.components import connected_components
from duesledger.llm.decontamination import contamination, find_phrases
from duesledger.llm.fingerprints import as_text, containment, merge_sketches, resemblance, sketch
from duesledger.llm.license_scan import Notice, find_notices, license_notices, patience_alignment, scan_licenses
from duesledger.llm.mixing import mix_sources, take_mix
from duesledger.llm.sharding import shard_rows
from duesledger.llm.similarity_join import choose_boundary, similar_groups, size_class
from duesledger.llm.site_style import main_texts, page_text, place_importance
from duesledger.llm.token_counts import WORD_END, PieceCounter, count_tokens, read_pieces
from duesledger.llm.toxicity import backoff_counts, letter_grams, toxicity_score, train_toxicity
from duesledger.llm.words import count_words, lower_ascii, split_words

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "io", "un")]
#: Rows that every operator has to take: NULL, empty, blank, non-ASCII and very long texts.
ODD = [None, "", " \t\n", "É", "x" * 50_000, "ÀB cd " * 9_000]


def made_up_texts(seed: int, n: int, longest: int = 60) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=rng.randint(1, longest))) for _ in range(n)]


def documents(spark, texts, first=1):
    rows = [(first + i, t, "clashing") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, node string")


def ascii_words(text: str | None) -> list[str]:
    lowered = (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def test_words_are_cut_at_ascii_white_space_and_only_a_to_z_lowered(spark):
    texts = ["É Ab c\x0bD", *ODD]
    rows = documents(spark, texts).select(split_words(lower_ascii(F.col("text"))), count_words(F.col("text"))).collect()
    assert [r[0] for r in rows] == [ascii_words(t) for t in texts]
    assert [r[1] for r in rows] == [len(ascii_words(t)) for t in texts]


def similar_by_brute_force(texts, words, percent):
    sets = {}
    for i, text in enumerate(texts, 1):
        w = ascii_words(text)
        sets[i] = {tuple(w[j : j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low, high = sorted((group[a], group[b]))
                    group = {i: low if g == high else g for i, g in group.items()}
                    changed = True
    return {(i, len(sets[i]), group[i]) for i in sets}


def test_similarity_join_finds_the_groups_of_all_pairs(spark):
    rng = random.Random(3)
    texts = [*ODD, *ODD[:3]]
    for base in made_up_texts(1, 14, 40) + made_up_texts(2, 14, 12):
        for edits in (0, 0, 1, 1, 2, 3):  # copies, near copies and chains of them
            w = base.split()
            for _ in range(edits):
                w[rng.randrange(len(w))] = rng.choice(WORDS)
            texts.append(" ".join(w).upper() if rng.random() < 0.2 else " ".join(w))
    for words, percent in ((2, 80), (4, 85)):
        found = {tuple(r) for r in similar_groups(documents(spark, texts), words, percent).collect()}
        assert found == similar_by_brute_force(texts, words, percent)


def test_unlike_texts_around_one_phrase_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "ADDED_TASKS", 2)  # counts are added in several steps
    # Passages that most texts repeat, so that the phrase is the rarest thing in many of them, and a few near copies.
    rng, passages = random.Random(8), made_up_texts(13, 12, 40)
    phrase = "a phrase that many unlike texts have in common"
    texts = [" ".join([*rng.sample(passages, rng.randint(2, 8)), *([phrase] if i % 3 else [])]) for i in range(150)]
    texts += [f"{text} end" for text in texts[:20]]
    found = {tuple(r) for r in similar_groups(documents(spark, texts), 3, 80).collect()}
    assert found == similar_by_brute_force(texts, 3, 80) and len({r[2] for r in found}) > 100


def test_sets_that_can_link_are_in_neighbouring_size_classes(spark):
    for percent in (50, 80, 85, 100):
        classes = [r[0] for r in spark.range(1, 3001).orderBy("id").select(size_class(F.col("id"), percent)).collect()]
        assert all(classes[100 * a // percent - 1] - classes[a - 1] in (0, 1) for a in range(1, 3001) if 100 * a // percent <= 3000)


def test_similarity_join_tells_rows_apart_that_share_an_id(spark):
    one, other = made_up_texts(11, 2, 60)
    one, other = f"{one} {one[::-1]} {other}", f"{other} {other[::-1]}"
    rows = [(1, other), (5, one), (5, f"{other} end"), (5, one), (7, f"{one} end"), (None, f"{one} fin"), (None, "alone"), (None, None)]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 2, 80).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 0), (0, 5), (1, 1), (5, 1), (5, 5), (5, 5), (7, 5)]


def test_similarity_join_of_an_empty_table_is_empty(spark):
    assert similar_groups(documents(spark, ["a"]).limit(0)).count() == 0


def test_boundary_between_small_and_large_follows_the_cost():
    assert choose_boundary({8: 1000}, 85) >= 8  # a few subsets are cheaper than comparisons
    assert choose_boundary({24: 1000, 200: 10}, 60) < 24  # millions of subsets are not


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 100), (5, 5)]
    found = {tuple(r) for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {(i, 1) for i in range(1, 41)} | {(100, 100), (101, 100)}


def test_shards_are_level_gapless_and_keep_most_rows_when_one_is_added(spark):
    rows = documents(spark, made_up_texts(4, 600)).withColumn("size", F.length("text"))
    dealt = {n: shard_rows(rows, "doc_id", F.col("size"), ["doc_id"], shards=n, slack=0.01).collect() for n in (8, 9)}
    for n, found in dealt.items():
        loads, slots = [0] * n, [[] for _ in range(n)]
        for r in found:
            loads[r.shard] += r.size
            slots[r.shard].append(r.slot)
        assert len(found) == 600 and all(sorted(s) == list(range(len(s))) for s in slots)
        assert max(loads) <= 1.01 * sum(loads) / n
    before = {r.doc_id: r.shard for r in dealt[8]}
    moved = sum(before[r.doc_id] != r.shard for r in dealt[9])
    assert moved < 600 * 0.45  # dealing anew would move eight of nine


def test_mix_comes_near_its_targets_and_reruns_agree(spark):
    sizes = {"a": 900, "b": 40, "c": 100, None: 60, "empty": 10}
    rows = [(i, s, 0 if s == "empty" else 5) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    table = spark.createDataFrame(rows, "doc_id long, source string, n int")
    mixed = [mix_sources(table, ["doc_id"], "source", F.col("n")).orderBy("doc_id").collect() for _ in range(2)]
    assert mixed[0] == mixed[1] and len(mixed[0]) == len(rows)
    # In code point order the weights are a 3, b 1, c 2, empty 3, NULL 1; water-filling by hand:
    # b, c, empty and NULL stop at twice their size, and a takes the rest of 8250.
    want = {"a": 8250 - 400 - 1000 - 600, "b": 400, "c": 1000, "empty": 0, None: 600}
    for source, target in want.items():
        own = [r for r in mixed[0] if r.source == source]
        assert abs(own[0].target - target) < 1e-6
        assert abs(sum(r.size * r.copies for r in own) - target) <= 5 and max(r.copies for r in own) <= 2


def test_mix_repeats_whole_rows_whatever_their_columns_are_called(spark):
    rows = [(i, "ab"[i % 10 == 0], 5, "x", None) for i in range(300)] + [(None, None, 5, "x", None)] * 2
    table = spark.createDataFrame(rows, "doc_id long, source string, n int, edge string, target int")
    copies = {r.doc_id: r.copies for r in mix_sources(table, ["doc_id"], "source", F.col("n")).collect()}
    taken = take_mix(table, ["doc_id"], "source", F.col("n"))
    assert taken.columns == table.columns
    found = [r.doc_id for r in taken.collect()]
    assert all(found.count(i) == n * (2 if i is None else 1) for i, n in copies.items())


def test_benchmark_phrases_are_found_wherever_they_stand(spark):
    item = made_up_texts(5, 1, 1)[0] + " " + " ".join(WORDS[:14])
    texts = [*ODD, f"Intro, {item.upper()}! {item}", " ".join(WORDS[:9]), "x " + " ".join(WORDS[3:13]), *made_up_texts(6, 30)]
    items = spark.createDataFrame([("q1", item), ("q2", item), ("short", "bio."), ("none", "!"), ("null", None)], "item_id string, text string")
    windows = {}
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ".join(ascii_words(t)))
    for r in items.collect():
        w = words_of(r.text)
        for i in range(max(1, len(w) - 9)) if w else ():
            windows.setdefault(tuple(w[i : i + 10]), set()).add(r.item_id)
    expected = set()
    for i, text in enumerate(texts, 1):
        w, hit, ids = words_of(text), set(), set()
        for phrase, owners in windows.items():
            for at in range(len(w) - len(phrase) + 1):
                if tuple(w[at : at + len(phrase)]) == phrase:
                    hit.update(range(at, at + len(phrase)))
                    ids |= owners
        expected.add((i, len(w), len(hit), tuple(sorted(ids))))
    found = contamination(documents(spark, texts), items).collect()
    assert {(r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in found} == expected


def test_benchmark_phrases_with_repeated_and_missing_ids(spark):
    phrase, other = " ".join(WORDS[:10]), " ".join(WORDS[10:19])
    rows = [(1, phrase), (1, phrase), (1, other), (None, f"{phrase} x"), (None, other), (None, None)]
    items = spark.createDataFrame([("q", phrase)], "item_id string, text string")
    found = contamination(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    expected = [(1, 10, 10), (1, 10, 10), (1, 9, 0), (None, 11, 10), (None, 9, 0), (None, 0, 0)]
    assert Counter((r.doc_id, r.n_words, r.n_hit) for r in found) == Counter(expected)


def test_proximity_matches_allow_a_word_in_between(spark):
    phrase = ["alpha", "beta", "gamma"]
    texts = ["alpha beta gamma", "alpha new beta gamma", "beta then nothing"]
    items = spark.createDataFrame([("q", " ".join(phrase))], "item_id string, text string")
    matches = find_phrases(documents(spark, texts), items, slop=1)
    assert {(r.doc_id, r.exact) for r in matches.collect()} == {(1, True), (2, False)}


def test_fingerprints_estimate_likeness_and_merge(spark):
    a = " ".join(f"w{i}" for i in range(3000))
    b = " ".join(f"w{i}" for i in range(1000, 4000))
    pair = spark.createDataFrame([(a, b, "w1 w2", None)], "a string, b string, short string, none string")
    words = pair.select(*[split_words(F.col(c)).alias(c) for c in pair.columns])
    s = words.select(*[sketch(F.col(c)).alias(c) for c in words.columns])
    row = s.select(
        resemblance(F.col("a"), F.col("b")), containment(F.col("a"), F.col("b")), resemblance(F.col("a"), F.col("a")),
        resemblance(F.col("none"), F.col("none")), resemblance(F.col("none"), F.col("a")), as_text(F.col("none")),
    ).first()
    assert abs(row[0] - 0.5) < 0.15 and abs(row[1] - 2 / 3) < 0.2 and list(row[2:]) == [1.0, 1.0, 0.0, ""]
    halves = spark.createDataFrame([(1, f"{' '.join(a.split()[:1502])}"), (1, f"{' '.join(a.split()[1498:])}")], "g int, t string")
    parts = halves.select("g", split_words(F.col("t")).alias("w")).select("g", sketch(F.col("w")).alias("s"))
    assert merge_sketches(parts, ["g"], "s").first()["s"] == s.first()["a"]


def greedy_count(word: tuple[int, ...], pieces: set[tuple[int, ...]]) -> int:
    at = count = 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in pieces), None)
        if end is None:
            return 1
        at, count = end, count + 1
    return count


def test_automaton_counts_what_greedy_longest_match_counts():
    rng = random.Random(8)
    for _ in range(60):
        pieces = {tuple(rng.choices(b"abc", k=rng.randint(1, 5))) for _ in range(12)}
        pieces |= {(*p, WORD_END) for p in rng.sample(sorted(pieces), 5)} | {(WORD_END,)}
        counter = PieceCounter(pieces)
        for _ in range(60):
            word = (*rng.choices(b"abc", k=rng.randint(1, 12)), WORD_END)
            assert counter.count(word) == greedy_count(word, pieces)


def test_token_counts_of_odd_texts(spark, tmp_path):
    path = tmp_path / "vocabulary.json"
    path.write_text(json.dumps({"model": {"vocab": {"ab</w>": 0, "a": 1, "b</w>": 2, "c</w>": 3}}}))
    texts = ["AB ab", "aab c", "", None, "é"]
    found = documents(spark, texts).orderBy("doc_id").select(count_tokens(F.col("text"), read_pieces(str(path)))).collect()
    assert [r[0] for r in found] == [2, 3, 0, 0, 1]


def test_toxicity_is_learned_from_allowed_labels(spark):
    rng = random.Random(9)
    texts = made_up_texts(9, 400)
    toxic = [int(rng.random() < 0.3) for _ in texts]
    # "zwx..." stands for insults, with endings that vary.
    texts = [f"{t} zwx{rng.choice(WORDS)} {t}" if bad else t for t, bad in zip(texts, toxic)]
    docs = documents(spark, [*texts, *ODD])
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic, 1)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    held = F.col("doc_id") % 5 == 0
    model = train_toxicity(docs, labels, ~held)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity_score(F.col("text"), model)).collect()}
    right = [(scores[i] >= 0.5) == bool(toxic[i - 1]) for i in range(5, 401, 5)]
    assert sum(right) >= 0.95 * len(right)
    assert all(0 <= s <= 1 for s in scores.values()) and scores[401] < 0.5 and scores[402] < 0.5
    nothing = train_toxicity(docs, labels.limit(0), ~held)
    assert docs.select(toxicity_score(F.col("text"), nothing).alias("s")).filter("s >= 0.5").count() == 0


def test_backoff_counts_cover_all_texts(spark):
    texts = ["Abc abd, abc", "xbc", "äbc 12", None, ""]
    grams = {g for word in ("abc", "abd", "xbc", "äbc") for g in letter_grams(word)}
    longer = {g[-n:] for g in grams for n in range(2, 6)}
    wanted = letter_grams("abc")
    contexts = {g[1:-1][3 - n :] for g in wanted for n in range(4)}
    expected = {g: n for g, n in Counter(g[1:] for g in longer).items() if g[:-1] in contexts}
    found = backoff_counts(documents(spark, texts), spark.createDataFrame([(g,) for g in wanted], "gram string")).collect()
    assert {r.gram: r.n for r in found} == expected and len(found) == len(expected)


def test_page_text_leaves_out_what_the_site_repeats(spark):
    page = lambda i, body: (i, f"http://site.example/{i}", f"<html><head><title>T</title></head><body>{body}</body></html>", "x")
    repeated = "<div class='top'>Welcome to the site</div>"
    rows = [page(i, f"{repeated}<div class='body'><p>Story &amp; number {i}<p>more\n <b>of</b> {i}</div>") for i in range(20)]
    rows += [
        page(20, "<nav>Menu</nav><article><h1>Head</h1>text<script>1<2</script><div class='comments'>me</div></article><p>out"),
        (21, None, None, "x"),
        (22, "no host", "plain < text", "x"),
        (23, "http://site.example/", "<div class='body'>cut <a href='", "x"),
    ]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()
    text = {r.page_id: r.text for r in found}
    assert len(found) == 24 and all(text[i] == f"Story & number {i}\nmore of {i}" for i in range(20))
    assert (text[20], text[21], text[22], text[23]) == ("Head\ntext", "", "plain < text", "cut")


def test_page_text_leaves_out_what_repeats_inside_articles(spark):
    page = "<article><p>Story {0}</p><div class='box'>Read our best stories</div></article>"
    rows = [(i, "http://site.example/", page.format(i)) for i in range(20)]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i}" for i in range(20)}


def test_articles_are_found_whatever_stands_around_them():
    pages = [
        '<html><body class="page sidebar-right"><article><p>Text</p></article></body></html>',
        '<html class="no-menu"><body><article><p>Text</p></article>',
        '<body><article class="post comment-open"><p>Text</p></article>',
        '<body><form id="aspnetForm"><div class=menu>Menu</div><article><p>Text</p></article></form>',
        '<body><form id="aspnetForm"><nav>Menu</nav><p>Text</p></form>',
        '<div class="no-sidebar"><article><p>Text</p><form>Join</form></article></div><div class="comment-list"><article class="comment-body">Me too</article></div>',
    ]
    assert [page_text(page, frozenset()) for page in pages] == ["Text"] * len(pages)
    assert page_text("<nav>Menu</nav><div class='site-menu'>More</div>", frozenset()) == ""


def test_headings_that_recur_in_articles_stay(spark):
    page = "<body class='postid-{0}'><article id='post-{0}'><h1>Cake {0}</h1><h2>Ingredients</h2><ul><li>{0} eggs</ul><h2>Method</h2><p>Mix {0}</p><div><h3>Share</h3><i>now</i></div></article>"
    rows = [(i, "http://food.example/", page.format(i)) for i in range(40)]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Cake {i}\nIngredients\n{i} eggs\nMethod\nMix {i}" for i in range(40)}


def test_importance_equals_a_plain_computation(spark):
    rng = random.Random(3)
    pages = [[(tag, rng.choice(["a", "b", "c", f"own {i}"])) for tag in "pqr" for _ in range(rng.randint(0, 2))] for i in range(30)]
    rows = [(i, "http://x.example/", "".join(f"<div class={t}>{text}</div>" for t, text in page)) for i, page in enumerate(pages)]
    expected = {}
    different = [[d for d in page] for page in {tuple(page) for page in pages}]
    for tag in "pqr":
        own = [texts for page in different if (texts := [text for t, text in page if t == tag])]
        m, holders, sizes = len(own), Counter(text for texts in own for text in set(texts)), Counter(map(len, own))
        content = 1 - sum(math.log(k) for k in holders.values()) / len(holders) / math.log(m)
        layout = -sum(k / m * math.log(k / m) for k in sizes.values()) / math.log(m)
        expected[f"div.{tag}"] = 0.9 * content + 0.1 * layout
    pages = spark.createDataFrame(rows, "page_id long, host string, html string")
    assert {r.place: pytest.approx(r.importance) for r in place_importance(pages.withColumn("host", F.lit("x"))).collect()} == expected


def test_copies_of_a_page_keep_their_text(spark):
    rows = [(i, "http://site.example/", "<div><p>One story</p></div>") for i in range(5)]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in found] == ["One story"] * 5


def luhn_valid(digits: str) -> bool:
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def test_permutation_is_one_to_one(spark):
    new = spark.range(17 * 43).select(pseudonyms.permute(F.col("id"), F.lit(17), F.lit(43), "k")).collect()
    assert sorted(r[0] for r in new) == list(range(17 * 43))


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    # Made-up personal values; the last ones fail their check, don't exist or aren't personal.
    card = "4111 1111 1111 1111"
    texts = [f"pay {card} on 2020-02-29.", f"{card}, from 10.0.0.255", "29.02.2020 a.b@mail.example", "4111 1111 1111 1112", "2021-02-30", "1.2.3.999 v1.2", *ODD]
    docs = documents(spark, texts)
    found = docs.select("doc_id", "text", pseudonyms.personal_values(F.col("text")).alias("found"))
    new = found.withColumn("new", F.transform("found", lambda v: pseudonyms.pseudonym(v, "key")))
    out = [r[0] for r in new.orderBy("doc_id").select(pseudonyms.replace_values(F.col("text"), F.col("found"), F.col("new"))).collect()]
    first, second = re.search(r"pay (\d{4} \d{4} \d{4} \d{4}) on (\d{4}-\d\d-\d\d)\.", out[0]), re.match(r"(.{19}), from (\S+)$", out[1])
    assert first[1] == second[1] != card and luhn_valid(first[1].replace(" ", ""))
    year, month, day = first[2].split("-")
    assert first[2] != "2020-02-29" and out[2].startswith(f"{day}.{month}.{year} ") and out[2].endswith("@mail.example")
    assert second[2] != "10.0.0.255" and all(0 <= int(p) <= 255 for p in second[2].split("."))
    assert out[3:] == texts[3:]


def test_card_numbers_are_found_next_to_other_numbers(spark):
    # Made-up card numbers, between expiry dates, security codes and order numbers.
    card, other = "4111 1111 1111 1111", "5500 0000 0000 0004"
    texts = [f"{card} 12/27", f"{card} 123", f"12 {card.replace(' ', '')}", f"1234 {card}", f"{card} {other}", f"{card} 2020-02-29"]
    found = documents(spark, texts).select("doc_id", pseudonyms.personal_values(F.col("text")).alias("found"), "text")
    new = found.withColumn("new", F.transform("found", lambda v: pseudonyms.pseudonym(v, "key")))
    whole = pseudonyms.replace_values(F.col("text"), F.col("found"), F.col("new"))
    counts = F.zip_with("found", "new", pseudonyms.count_replaced)
    rows = new.orderBy("doc_id").select(whole.alias("text"), counts.alias("n")).collect()
    hidden = rows[0].text[:19]
    assert hidden != card and luhn_valid(hidden.replace(" ", ""))
    assert [r.text for r in rows[:4]] == [t.replace(card, hidden).replace(card.replace(" ", ""), hidden.replace(" ", "")) for t in texts[:4]]
    assert rows[4].text.startswith(f"{hidden} ") and other not in rows[4].text and rows[5].text[:19] == hidden
    assert [sum(r.n) for r in rows] == [1, 1, 1, 1, 2, 2] and "2020-02-29" not in rows[5].text


def test_telephone_numbers_stay_telephone_numbers(spark):
    # Made-up numbers; the last ones are no telephone numbers.
    texts = ["+1 (414) 555-0198 4111111111111111", "414-555-0198.", "+49 30 1234567", "+31 20 555 0199", "114-555-0198", "1000 2000 3000"]
    found = documents(spark, texts).select("doc_id", "text", pseudonyms.personal_values(F.col("text")).alias("found"))
    new = found.withColumn("new", F.transform("found", lambda v: pseudonyms.pseudonym(v, "key")))
    out = [r[0] for r in new.orderBy("doc_id").select(pseudonyms.replace_values(F.col("text"), F.col("found"), F.col("new"))).collect()]
    first = re.fullmatch(r"\+1 \(([2-9]\d\d)\) ([2-9]\d\d)-(\d{4}) \d{16}", out[0])
    assert first and "-".join(first.groups()) + "." == out[1] != texts[1]
    assert re.fullmatch(r"\+49 \d0 \d{7}|\+49 3\d \d{7}", out[2]) and out[2] != texts[2]
    assert re.fullmatch(r"\+31 2\d \d{3} \d{4}", out[3]) and out[3] != texts[3]
    assert out[4:] == texts[4:]


def iban_valid(number: str) -> bool:
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def test_account_and_security_numbers_and_written_dates_keep_their_format(spark):
    # Made-up numbers; those of the last texts are invalid.
    german, british, card = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "4111 1111 1111 1111"
    texts = [f"to {german}.", german.replace(" ", ""), f"{british} is paid", f"BE68 5390 0754 7034 PLUS", f"AB12 {card}",
             "078-05-1120", "born 1 March 1980, 1980/03/01, March 1, 1980", "DE88 3704 0044 0532 0130 00", "666-05-1120", "31 June 1980"]
    found = documents(spark, texts).select("doc_id", "text", pseudonyms.personal_values(F.col("text")).alias("found"))
    new = found.withColumn("new", F.transform("found", lambda v: pseudonyms.pseudonym(v, "key")))
    out = [r[0] for r in new.orderBy("doc_id").select(pseudonyms.replace_values(F.col("text"), F.col("found"), F.col("new"))).collect()]
    hidden = re.fullmatch(r"to (DE\d\d( \d{4}){4} \d\d)\.", out[0])[1]
    assert hidden != german and iban_valid(hidden.replace(" ", "")) and out[1] == hidden.replace(" ", "")
    assert re.fullmatch(r"GB\d\dWEST\d{14} is paid", out[2]) and out[2] != texts[2] and iban_valid(out[2][:22])
    assert re.fullmatch(r"BE\d\d( \d{4}){3} PLUS", out[3]) and iban_valid(out[3][:19].replace(" ", "")) and out[3] != texts[3]
    assert out[4].startswith("AB12 ") and out[4][5:] != card and luhn_valid(out[4][5:].replace(" ", ""))
    assert re.fullmatch(r"\d{3}-\d\d-\d{4}", out[5]) and out[5] != texts[5]
    written, slashed, american = re.fullmatch(r"born (\d+ \w+ \d{4}), (\d{4}/\d\d/\d\d), (\w+ \d+, \d{4})", out[6]).groups()
    days = {datetime.strptime(written, "%d %B %Y"), datetime.strptime(slashed, "%Y/%m/%d"), datetime.strptime(american, "%B %d, %Y")}
    assert len(days) == 1 and days != {datetime(1980, 3, 1)}
    assert out[7:] == texts[7:]


def test_patience_alignment_pairs_equal_words_in_order():
    a, b = "x one two three y four x".split(), "one two zwei three four".split()
    assert patience_alignment(a, b) == [(1, 0), (2, 1), (3, 3), (5, 4)]


def licenses_in(text: str) -> set[str]:
    notices = {name: [Notice(t) for t in texts] for name, texts in license_notices().items()}
    return set(find_notices(text, notices, 0.8))


@pytest.mark.parametrize(
    "text, license",
    [
        ("Released under the BSD License", "BSD"),
        ("Licensed under CC BY 4.0", "CC-BY-4.0"),
        ("This text is licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
        ("Licensed under CC BY-NC-SA 3.0", "CC-BY-NC-SA-3.0"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
        ("This work is licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0"),
        ("# Frob is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License\n"
         "# as published by the Free Software Foundation; either version 2\n# of the License, or (at your option) any later version.", "GPL-2.0"),
        ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that "
         "the above copyright notice and this permission notice appear in all copies.", "ISC"),
        ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed */", "MPL-2.0"),
        ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance', "Apache-2.0"),
        ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions", "BSD"),
        ("He was released under the condition that the license of the public house be renewed by version 3 of the general plan.", None),
    ],
)
def test_licenses_are_told_apart(text, license):
    around = " ".join(WORDS)
    assert licenses_in(f"{around} {text} {around}") == ({license} if license else set())


def test_license_notices_are_found_with_changes_and_repeats(spark):
    notices = license_notices()
    filler = " ".join(WORDS)
    mit = notices["MIT"][1].replace("free of charge", "free").replace("Software", "Program")
    assert licenses_in(f"{filler} {mit} {filler}") == {"MIT"}
    gpl = notices["GPL-3.0"][0]
    texts = [f"{filler} {gpl} {gpl} {filler}", f"{filler} license public work general", *ODD]
    found = [r.licenses for r in scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found == [["GPL-3.0"], *[[]] * 7]

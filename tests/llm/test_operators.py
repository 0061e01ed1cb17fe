"""Corpus operators against brute force on small tables, odd rows included.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from custsight.llm import (
    decontaminate, domain_score, html_text, language, line_dedup, packing, pii, quality, simhash, token_records,
)
from custsight.llm.tokens import TextEncoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, id string, row string, key long, n_chars long"
ENGLISH = "the river and a stone were near old houses with small windows for people who like rain in autumn".split()
GERMAN = "der fluss und ein stein waren nahe alten häusern mit kleinen fenstern für leute die regen mögen".split()


def prose(seed, words=80, source=ENGLISH):
    rng = random.Random(seed)
    lines = [" ".join(rng.choices(source, k=12)).capitalize() + "." for _ in range(words // 12)]
    return "\n".join(lines)


def documents(spark, texts):
    """Documents with extra columns whose names operators might use themselves."""
    return spark.createDataFrame([(i, t, "en", "x", "y", 1, len(t or "")) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    long = " ".join(prose(i, 600) for i in range(20))
    texts = [(i, prose(i)) for i in range(30)] + [
        (30, None), (31, ""), (32, " \n\t "), (33, prose(3)), (34, prose(3) + " end"), (34, prose(3) + " end"),
        (None, prose(5)), (35, long), (36, "one"), (37, "one two"), (38, "é́ ß \U0001F600 Ω"), (31, "")]
    return texts, documents(spark, texts)


@pytest.fixture
def empty(spark):
    return documents(spark, [])


def test_simhash_fingerprints_and_groups(odd, empty):
    texts, docs = odd

    def plain(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for _, t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min(texts[i][0] for i in range(len(texts)) if group[i] == g and texts[i][0] is not None)
             for g in set(group)}
    want = Counter((doc, fp, least[g]) for (doc, _), fp, g in zip(texts, prints, group))
    got = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fp % (1 << 64), r.component_id) for r in got) == want
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(least.values())
    assert simhash.near_duplicates(empty).count() == 0 and simhash.drop_near_duplicates(empty).count() == 0


def test_unrelated_texts_without_an_id_or_with_the_same_one_all_stay(spark):
    texts = [(None, prose(1)), (None, prose(2)), (None, prose(3)), (None, prose(3)), (7, prose(4)), (7, prose(5)),
             (8, prose(5)), (9, prose(4))]
    kept = simhash.drop_near_duplicates(documents(spark, texts)).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter(
        [(None, prose(1)), (None, prose(2)), (None, prose(3)), (7, prose(4)), (7, prose(5))])


def test_links_of_anchors_larger_than_a_block(spark):
    rng = np.random.default_rng(0)
    center = int(rng.integers(0, 1 << 62))
    prints = {center ^ sum(1 << int(b) for b in rng.choice(62, size=rng.integers(0, 5), replace=False))
              for _ in range(400)}
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"), anchor_block=7)
    group = {p: p for p in prints}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for r in links.collect():
        assert (r.a ^ r.b).bit_count() <= 3
        group[root(r.a)] = root(r.b)
    near = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3]
    assert near and all(root(a) == root(b) for a, b in near)


def test_quality_counts_and_verdicts(spark, odd, empty):
    junk = [(100 + i, " ".join(w + "***" for w in prose(i).split())) for i in range(8)]
    loud = [(200 + i, prose(i).upper().replace(" ", "!! ")) for i in range(8)]
    docs = documents(spark, [(i, prose(i)) for i in range(60)] + junk + loud + [(300, "a b c " * 40), (301, None)])
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    assert all(got[i].kept for i in range(60)) and not any(r.kept for i, r in got.items() if i >= 100)
    assert (got[300].n_words, got[300].word_chars, got[300].n_repeat_words, got[300].base_failed) == (120, 120, 120, True)
    assert (got[301].n_words, got[301].base_failed) == (0, True)
    assert sorted(r.doc_id for r in quality.keep_good(docs).collect()) == list(range(60))
    assert quality.describe("a b\na b\n \n#|c")[:5] == (5, 7, 2, 1, 0)
    assert quality.judge_quality(odd[1]).count() == len(odd[0])
    assert quality.judge_quality(empty).count() == 0 and quality.keep_good(empty).count() == 0


def test_shared_lines_are_dropped(spark, odd, empty):
    shared = [(50 + i, f"Own {i}\n  All RIGHTS reserved.\t\n\nlast {i}\nall rights reserved.") for i in range(10)]
    texts = odd[0] + shared
    docs = documents(spark, texts)

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    seen = Counter(k for _, t in texts for k in {key(line) for line in (t or "").split("\n")})
    want = Counter()
    for doc, text in texts:
        lines = (text or "").split("\n")
        kept = "\n".join(line for line in lines if not key(line) or seen[key(line)] < 10)
        want[doc, kept, len(lines)] += 1
    got = line_dedup.drop_shared_lines(docs, counts=True).select("row.doc_id", "row.text", "n_lines", "n_dropped")
    rows = got.collect()
    assert Counter((r.doc_id, r.text, r.n_lines) for r in rows) == want
    assert all(r.n_dropped == 2 for r in rows if (r.doc_id or 0) >= 50)
    plain = line_dedup.drop_shared_lines(docs)
    assert plain.columns == docs.columns and plain.where(F.length("text") != F.col("n_chars")).count() == 0
    assert line_dedup.drop_shared_lines(empty).count() == 0


def test_a_very_long_text_loses_very_many_lines(spark):
    # Compared line by line with all dropped ones, this would take many minutes.
    lines = [x for i in range(30_000) for x in ("All rights reserved.", f"own {i}")]
    docs = documents(spark, [(i, "all rights reserved.") for i in range(9)] + [(9, "\n".join(lines))])
    got = {r.doc_id: r.text for r in line_dedup.drop_shared_lines(docs).collect()}
    assert got == {**{i: "" for i in range(9)}, 9: "\n".join(lines[1::2])}


def test_benchmark_passages_with_edits(spark, odd, empty):
    rng = random.Random(1)
    items = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(25)) for _ in range(5)]
    edited = items[1][:40] + "XY" + items[1][43:90] + items[1][94:]
    texts = odd[0] + [(60, f"{prose(1)} {items[0].upper()} end"), (61, f"{edited}\n{prose(2)}"),
                      (62, prose(9) + items[2][:80]), (63, f"{'long text ' * 150_000}{items[3]} tail")]
    bench = spark.createDataFrame([*enumerate(items), (8, None), (9, "short")], "item_id long, text string")
    for block in (4_000_000, 300):
        found = decontaminate.find_benchmark_passages(documents(spark, texts), bench, block).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(60, 0), (61, 1), (63, 3)}
    place = {r.doc_id: r for r in found}
    assert dict(texts)[60][place[60].start:place[60].end] == items[0].upper() and place[61].edits >= 4
    kept = decontaminate.drop_contaminated(documents(spark, texts), bench)
    assert kept.count() == len(texts) - 3 and kept.columns == empty.columns
    twice = decontaminate.find_benchmark_passages(documents(spark, texts), bench.unionByName(bench))
    assert twice.count() == 3
    assert decontaminate.find_benchmark_passages(odd[1], bench.limit(0)).count() == 0
    assert decontaminate.find_benchmark_passages(empty, bench).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(name, odd):
    own = TextEncoder(tokenizer_file(name))
    texts = [t for _, t in odd[0] if t] + ["a  b", " a ", "x \n y\n\nz", "it's  we'll", "Straße, ŒUVRE!!", "1 22 é́"]
    assert all(own.encode(t).tolist() == own.tokenizer.encode(t, add_special_tokens=False).ids for t in texts)


def test_packing_keeps_every_token_once(odd, empty):
    path = tokenizer_file("word_bpe_49k.json")
    texts, docs = odd
    pieces = packing.pack_documents(docs.coalesce(1), path, 2, capacity=256).toPandas()
    own = TextEncoder(path)
    want = Counter(own.encode(t).tobytes() + np.array([2], "<u4").tobytes() for _, t in texts)
    got, part = Counter(), b""
    for r in pieces.sort_values(["doc_tokens", "doc_id", "start"]).itertuples():
        assert len(r.ids) == 4 * r.length
    for _, rows in pieces[pieces.doc_id.notna()].groupby("doc_id"):
        if len(rows.start) == len(set(rows.start)):
            part = b"".join(rows.sort_values("start").ids)
            got[part] += 1
    assert all(n <= want[ids] for ids, n in got.items()) and pieces.length.sum() == sum(len(i) // 4 * n for i, n in want.items())
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        ends = (rows.offset + rows.length).tolist()
        assert rows.offset.tolist() == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack_documents(empty, path, 2).count() == 0


def test_token_records_round_trip(spark, odd, empty, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    folder = str(tmp_path / "records")
    index = token_records.write_token_records(odd[1], path, 0, folder)
    rows = token_records.read_token_records(spark, folder, token_records.with_global_start(index)).collect()
    own = TextEncoder(path)
    want = Counter((doc, own.encode(t).tobytes() + b"\0\0\0\0") for doc, t in odd[0])
    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == want
    rows.sort(key=lambda r: r.start)
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids) and [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]
    token_records.write_token_records(empty, path, 0, str(tmp_path / "none"))
    assert token_records.read_token_records(spark, str(tmp_path / "none")).count() == 0
    record = token_records.frame(np.array([1, 70_000], "<u4"))
    assert token_records.unframe(record).tolist() == [1, 70_000]
    with pytest.raises(ValueError):
        token_records.unframe(record[:14] + b"\xff" + record[15:])


def test_personal_data(spark, odd, empty):
    texts = odd[0] + [
        (70, "Write to jo.doe@mail.example.org_x+y@b.co, or +1 (555) 010-9999 é 10.0.0.255 256.1.1.1 1.2.3.4.5.6.7.8"),
        (71, "4111 1111 1111 1111 and 4111-1111-1111-1112 " + "9" * 5000)]
    texts += [(100 + i, f"account: u{i}@ex.org now") for i in range(12)] + [(120, "account: hidden(at)9ex now")]
    got = {r.doc_id: r for r in pii.summarize(pii.find_personal_data(documents(spark, texts))).collect()}
    assert (got[70].n_email, got[70].n_ip, got[70].n_card, got[70].n_phone) == (2, 3, 0, 1)
    assert (got[71].n_email, got[71].n_ip, got[71].n_card, got[71].n_phone) == (0, 0, 1, 0)
    assert got[71].spans == "card:0:19" and got[71].base_sha256 == hashlib.sha256(b"card:0:19").hexdigest()
    assert got[100].spans == "email:9:18" and got[120].spans == "email:9:22" and got[120].n_email == 0
    assert got[30].spans == "" and len(got) == len({d for d, _ in texts})
    assert pii.find_personal_data(empty).count() == 0


def test_labels_at_the_start_of_a_line_give_identifiers_away(spark):
    def text(i, value):
        own = chr(ord("a") + i)
        return f"{prose(i, 24)} order {own}.\nPhone:{' ' if i % 2 else chr(160)}{value}\n{own}{own} regards"

    texts = [(i, text(i, f"+1-555-010-{1000 + i}")) for i in range(20)] + [(20, text(20, "555-0199"))]
    got = {r.doc_id: r.spans for r in pii.summarize(pii.find_personal_data(documents(spark, texts))).collect()}
    start = texts[20][1].index("555-0199")
    assert got[20] == f"phone:{start}:{start + 8}"


def test_discovery_takes_many_unseen_values_and_goes_on_until_none_is_left(spark):
    values = [(f"+{i}", 3, ["< tel:"]) for i in range(1200)]
    # Each label is trusted only once the values of the one before it are known.
    sizes = [400, 150, 55, 18, 3]
    for step, size in enumerate(sizes):
        patterns = [f"< label{step - 1}" if step else "< tel:", f"< label{step}"]
        values += [(f"u{step}-{i}", -1, patterns) for i in range(size)]
    values += [(f"n{i}", -1, ["< the"]) for i in range(200)] + [(f"+{i}", 3, ["< the"]) for i in range(20)]
    rows = spark.createDataFrame(values, "value string, kind int, patterns array<string>")
    found = [r.value for r in pii.discover(rows).collect()]
    assert sorted(found) == sorted(f"u{step}-{i}" for step, size in enumerate(sizes) for i in range(size))


def test_identifiers_of_several_digit_groups_are_found_whole(spark):
    texts = [(i, f"tel: +1-555-010-{1000 + i} or") for i in range(20)] + [
        (30, "tel: (017) 555-7713 or"), (31, "tel: 017 555 7714, or"), (32, "1 2 3 4 5 6 7 8 9 and 10 10.0.0.1 80")]
    got = {r.doc_id: r.spans for r in pii.summarize(pii.find_personal_data(documents(spark, texts))).collect()}
    assert (got[30], got[31], got[32]) == ("phone:5:19", "phone:5:17", "ip:25:33")


def test_languages_on_held_out_texts(spark, empty):
    rows = [(i, prose(i, 40, ENGLISH if i % 2 else GERMAN), "en" if i % 2 else "de") for i in range(80)]
    train = spark.createDataFrame([r for r in rows if r[0] < 60] + [(90, None, "en"), (91, "x", None)],
                                  "doc_id long, text string, lang string")
    model = language.fit_language_model(train)
    test = documents(spark, [(i, t) for i, t, _ in rows if i >= 60] + [(90, None), (91, "12 !"), (92, prose(1, 4000))])
    got = {r.doc_id: r for r in language.predict_languages(test, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows if i >= 60)
    assert (got[90].lang_pred, got[91].lang_pred, got[92].lang_pred) == ("und", "und", "en")
    assert all(0 <= r.score <= 1 for r in got.values())
    mixed = language.label_texts(model, [prose(1, 24) + "\n" + prose(2, 24, GERMAN)])[0]
    assert min(mixed) > 15
    assert language.predict_languages(empty, language.fit_language_model(train.limit(0))).count() == 0


def test_domain_score_prefers_the_target(spark, odd, empty):
    docs = documents(spark, [(i, prose(i, 80, ENGLISH if i < 40 else GERMAN)) for i in range(80)] + [(90, None)])
    target = spark.createDataFrame([(i,) for i in range(20)], "doc_id long")
    got = {r.doc_id: r.score for r in domain_score.score_domain(docs, target).collect()}
    assert max(got[i] for i in range(20, 40)) < min(got[i] for i in range(40, 80))
    assert domain_score.score_domain(empty, target).count() == 0
    assert domain_score.score_domain(odd[1], target.limit(0)).count() == len(odd[0])


def test_main_text_of_pages(spark):
    text = "The old town lies by the river, and most of the houses in it are as old as the bridge that leads to it."
    page = (f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav>"
            f"<div class='cookie-notice'>{text}</div><article><h1>Old&nbsp;Town</h1><p>{text}<br>More\n\n text.<p>Short.</p>"
            f"<script>var a='</p>';</script><form>Name</form></article><div id=comments><p>{text}</p></div>"
            f"<footer>&copy; 2024</footer></body></html>")
    bare = f"<body><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul><p>{text}</p><p>Short.</p><p>{text}</p></body>"
    pages = spark.createDataFrame([(1, "u", page), (2, "u", bare), (3, None, None), (4, "u", "<p <<a"), (4, "u", "")],
                                  "page_id long, url string, html string")
    got = html_text.extract_main_text(pages).collect()
    assert got[0].text == f"Old Town\n\n{text} More text.\n\nShort."
    assert got[1].text == f"{text}\n\nShort.\n\n{text}"
    assert [r.text for r in got[2:]] == ["", "", ""]
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_every_ngram_has_a_count_of_its_own(spark):
    rng = random.Random(3)
    texts = ["".join(chr(rng.randrange(0x4E00, 0x9F00)) for _ in range(50_000)) for _ in range(16)]
    rows = spark.createDataFrame([(t, i < 8) for i, t in enumerate(texts)], "text string, in_target boolean")
    marked = ["\n" * domain_score.ORDERS + t for t in texts]
    pairs = {t[i:i + 2] for t in marked for i in range(len(t) - 1)}
    sums = domain_score.count_grams(rows).where("size = 2").toPandas()
    assert len(sums) == len(pairs)
    keys = sums["gram"].to_numpy().view(np.uint64)
    counts = sums[["target", "background"]].to_numpy()
    table = domain_score.GramCounts(keys, counts)
    assert (table.find(keys) == counts).all() and not table.find(keys + np.uint64(1 << 40)).any()


TOWN = "The old town lies by the river, and most of the houses in it are as old as the bridge that leads to it."


@pytest.mark.parametrize("wrapper", ["div class='content-sidebar-wrap'", "div class=has-sidebar", "div id=no-sidebar",
                                     "form method=post", "div class='comments-open'"])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_a_wrapper_does_not_rule_out_the_article(wrapper, inner):
    replies = "".join(f"<div class=comment><article class=comment-body><p>{TOWN} {TOWN}</p></article></div>" for _ in "12")
    if inner == "div":
        replies = replies.replace("article", "div")
    page = (f"<body><div class=cookie-notice><p>{TOWN}</p></div><{wrapper}><{inner}><h1>Town</h1><p>{TOWN}</p><p>{TOWN}</p>"
            f"</{inner}><div class=sidebar><p>{TOWN}</p></div><div id=comments>{replies}</div></{wrapper.split()[0]}></body>")
    # A short heading at the edge of unmarked text goes with the text after it.
    assert html_text.main_text(page) == f"Town\n\n{TOWN}\n\n{TOWN}"


@pytest.mark.parametrize("start", ["<html>", "<html lang=en>", "<html lang='pl-PL'>"])
@pytest.mark.parametrize("text", [
    "Stare miasto leży nad rzeką, a większość jego domów ma tyle lat, ile most, który do niego prowadzi.",
    "Vanhakaupunki sijaitsee joen rannalla, ja useimmat sen taloista ovat yhtä vanhoja kuin sinne johtava silta.",
    "Старый город стоит у реки, и большинство его домов построено тогда же, когда и мост, который к нему ведёт.",
    "旧市街は川のほとりにあり、そこにある家のほとんどは、町へと続く橋と同じくらい古いものです。"])
def test_unmarked_pages_in_languages_without_stop_words(start, text):
    page = f"{start}<body><ul><li><a href=/a>{text}</a></ul><p>{text}</p><p>Foto.</p><p>{text}</p></body></html>"
    assert html_text.main_text(page) == f"{text}\n\nFoto.\n\n{text}"


def test_stop_words_still_rule_out_lists_of_terms():
    terms = "Bridges, Churches, Gardens, Houses, Museums, Parks, Rivers, Squares, Streets, Towers, Walls"
    assert html_text.main_text(f"<body><p>{TOWN}</p><p>{terms}</p></body>") == TOWN


def test_tokenizer_folder_comes_from_the_environment():
    assert tokenizer_file("a.json") == os.path.join(os.environ["TOKENIZER_DIR"], "a.json")

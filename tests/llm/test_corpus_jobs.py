"""The corpus jobs on small tables that each test builds, against brute force or a round trip.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from carousel_analytics.llm import (
    byte_bpe,
    decontamination,
    license_scan,
    main_text,
    near_duplicates,
    ngram_model,
    personal_data,
    quality_rules,
    sharding,
    token_files,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, kept boolean"
WORDS = [a + b for a in "ba de fi go ku lam mer nos pir tal".split() for b in "an el is or um ta re".split()]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


ODD = [None, "", "  \n\t ", "one", "A a a é 𝒳", "\x1c x", "word " * 3000, "x" * 50_000, "#" * 300, prose(1, 80), prose(1, 80)]


def documents(spark, texts, sources=("s",)):
    rows = [
        (k, t, None if k % 3 else "en", sources[k % len(sources)], None if t is None else len(t), "clash", None) for k, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD, (None, "s"))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


# --- quality rules


def test_quality_measures_match_brute_force(spark, odd):
    measured = {r.row.doc_id: r for r in quality_rules.measure(odd).collect()}
    for k, text in enumerate(ODD):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
        r = measured[k]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))


def test_a_distrusted_host_gets_the_strict_limits(spark):
    mild = " ".join(w + "#" * (i % 6 == 0) for i, w in enumerate(prose(3, 60).split()))
    texts = [mild if k % 2 else prose(k + 10, 60) for k in range(40)] + [prose(k + 90, 60) for k in range(40)] + [mild]
    docs = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") < 40, "bad").otherwise("good"))
    kept = {r.doc_id for r in quality_rules.keep_good_documents(docs).collect()}
    assert kept == {k for k in range(81) if k >= 40 or k % 2 == 0}


# --- near duplicates


def test_near_duplicates_match_brute_force(spark):
    pick, texts = random.Random(5), []
    for g in range(12):
        base = prose(100 + g, 120).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(pick.randrange(6)):
                copy[pick.randrange(len(copy))] = pick.choice(WORDS) + "x"
            texts.append(" ".join(copy))
    texts += [None, "", "one", "ONE", "one two"]
    sets = [set(near_duplicates.shingles(t).tolist()) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = by_id(near_duplicates.near_duplicates(documents(spark, texts)))
    assert [found[k].component_id for k in range(len(texts))] == group
    assert [found[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]


# --- main text


def test_short_paragraphs_between_adverts_stay():
    page = "".join(f'<p>some nine words stand in this short paragraph {k}</p><div class="ad">Buy {k}</div>' for k in range(250))
    assert main_text.article(f"<body>{page}</body>", {}).count("\n") == 249


def test_the_cut_keeps_a_short_line_among_its_neighbours():
    long = f"<div>{prose(1, 40)}</div>"
    blocks = main_text.read_blocks(f"<body><section>{long}<div>Yes.</div>{long}</section><div>Yes.</div></body>")
    assert [main_text.odds_of_content(b, 0.0) > 0 for b in blocks] == [True, False, True, False]
    assert main_text.article(f"<body><section>{long}<div>Yes.</div>{long}</section></body>", {}).count("Yes.") == 1
    assert main_text.article("<body><div>Yes.</div></body>", {}) == ""


def test_labels_cost_as_little_as_any():
    pick = random.Random(4)
    for _ in range(60):
        n = pick.randrange(1, 9)
        prices = [pick.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, pick.random()) for a, b in itertools.combinations(range(n), 2) if pick.random() < 0.4]

        def cost(labels):
            wrong = sum(abs(p) for p, label in zip(prices, labels) if (p > 0) != label)
            return wrong + sum(strength for a, b, strength in edges if labels[a] != labels[b])

        least = min(map(cost, itertools.product([False, True], repeat=n)))
        assert cost(main_text.labels(prices, edges)) == pytest.approx(least)


def test_main_text_of_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.extract(pages).collect() == []


# --- personal data


def test_personal_data_positions_and_masking(spark):
    text = "𝒳 write to a.b@ex.org or +1 (555) 123-4567, host 10.0.0.1 not 999.1.1.1, card 4111 1111 1111 1111."
    found = by_id(personal_data.find(documents(spark, [text, None, "@" * 2000 + "1" * 2000])))
    spans = {k: [text[s.start : s.end] for s in found[0][k]] for k in personal_data.KINDS}
    assert spans == {"email": ["a.b@ex.org"], "ip": ["10.0.0.1"], "card": ["4111 1111 1111 1111"], "phone": ["+1 (555) 123-4567"]}
    masked = by_id(personal_data.mask(documents(spark, [text, None])))
    assert masked[0].text == "𝒳 write to [EMAIL] or [PHONE], host [IP] not 999.1.1.1, card [CARD]."
    assert masked[0].n_chars == len(masked[0].text) and masked[1].text is None and masked[0].row == "clash"


def test_keys_are_secrets_only_behind_words_that_introduce_them(spark):
    # Made-up keys: hashes of small numbers.
    keys = [hashlib.sha1(str(k).encode()).hexdigest() for k in range(8)]
    texts = [f'{prose(k, 3)} token = "{key}" or "{key[::-1]}" now' for k, key in enumerate(keys)]
    texts += [f"built from {keys[0][:-1]}0", 'token = "q7short"']
    docs = documents(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") < 4, 1).when(F.col("doc_id") > 7, F.col("doc_id")))
    masked = sorted(r.text for r in personal_data.mask(docs).collect())
    wanted = [f"{prose(k, 3)} token = [SECRET] or [SECRET] now" for k in range(8)]
    assert masked == sorted([*wanted, texts[8], "token = [SECRET]"])  # the last one has another form


def test_formats_match_brute_force(spark):
    pick = random.Random(8)
    parts = ["a.b@ex.org", "@", "x@y", "1.2.3.4", "300.1.1.1", "4111111111111111", "4111 1111 1111 1112", "+1 (55) 123-4567", "+1", ".", " ", "7", "é"]
    texts = ["".join(pick.choices(parts, k=12)) for _ in range(300)]
    byte = lambda m: all(int(x) <= 255 for x in m.split("."))
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", byte),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    found = by_id(personal_data.find(documents(spark, texts)))
    for k, text in enumerate(texts):
        for kind, (pattern, valid) in rules.items():
            assert [tuple(s) for s in found[k][kind]] == [m.span() for m in re.finditer(pattern, text) if valid(m[0])], (kind, text)


def test_context_finds_unusual_identifiers(spark):
    texts = [f"{prose(k, 5)} please write to user{k}@ex.org soon" for k in range(12)]
    texts += ["so please write to 5anna(at)ex soon", "so we saw 5anna(at)where soon"]
    found = by_id(personal_data.find(documents(spark, texts)))
    assert [(s.kind, texts[12][s.start : s.end]) for s in found[12].more] == [("email", "5anna(at)ex")]
    assert not found[13].more


def test_finds_count_everywhere_and_lead_to_further_patterns(spark):
    texts = [f"{prose(k, 5)} please write to user{k}@ex.org soon" for k in range(12)]
    texts += [f"so please write to 5anna{k}(at)ex soon" for k in range(6)] + [f"then kindly ask 5anna{k}(at)ex now" for k in range(6)]
    texts += ["5anna0(at)ex", "then kindly ask 7otto(at)ex now", "the 7otto(at)ex"]
    found = by_id(personal_data.find(documents(spark, texts)))
    assert [[texts[k][s.start : s.end] for s in found[k].more] for k in range(18, 27)] == [
        *[[f"5anna{k}(at)ex"] for k in range(6)], ["5anna0(at)ex"], ["7otto(at)ex"], ["7otto(at)ex"]
    ]


def test_scores_settle_and_unlike_instances_speak_against_a_pattern(spark):
    texts = [f"please write to user{k}@ex.org soon" for k in range(20)] + [f"please write to 5anna{k}(at)ex soon" for k in range(100)]
    texts += [f"it costs about +1 555 123 45{k} now" for k in range(10, 16)] + [f"it costs about {k} now" for k in range(10, 20)]
    found = by_id(personal_data.find(documents(spark, texts)))
    assert [len(found[k].more) for k in range(len(texts))] == [0] * 20 + [1] * 100 + [0] * 16


# --- licence notices


def test_license_detections_keep_the_outermost(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "CC BY\ncc-by", "the GNU General Public License v3", None, prose(2, 50)]
    rows = [r for r in license_scan.scan(documents(spark, texts)).orderBy("row.doc_id").collect()]
    assert [r.labels for r in rows] == ["apache-2.0", "cc-by", "gpl,gpl-3.0", "", ""]
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word) == (2, 0, 2)
    assert [r.score for r in rows[3:]] == [0.0, 0.0]


def test_license_names_may_run_over_indented_lines(spark):
    texts = ["MIT\n    License", "GNU General\t \n  Public\r\n License, version 3", "released under Creative  Commons\n\tAttribution 4.0"]
    rows = license_scan.scan(documents(spark, texts)).orderBy("row.doc_id").collect()
    assert [r.labels for r in rows] == ["mit", "gpl,gpl-3.0", "cc-by-4.0"]


# --- shards


def test_smallest_capacity_matches_all_partitions():
    pick = random.Random(2)
    for _ in range(100):
        sizes = [pick.randrange(1, 30) for _ in range(pick.randrange(1, 10))]
        shards, ends = pick.randrange(1, 5), np.cumsum(sizes)
        cuts = itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
        best = min(max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, len(sizes)))) for c in cuts)
        capacity = sharding.smallest_capacity(ends, shards)
        even = [0, *sharding.even_cuts(ends, shards, capacity)]
        assert capacity == best and max(sum(sizes[a:b]) for a, b in zip(even, even[1:])) <= best and even[-1] == len(sizes)


def test_cuts_are_the_smallest_with_few_cells_beside_a_heavy_group():
    for seed, heavy in ((1, [0.03]), (2, [0.2, 0.024]), (3, []), (4, [0.025] * 12)):
        make = np.random.default_rng(seed)
        places = np.unique(make.integers(0, 1 << 62, 300_000))
        sizes = make.integers(20, 5000, len(places))
        at = make.choice(len(places), len(heavy), replace=False)
        sizes[at] = (np.array(heavy) * sizes.sum()).astype(np.int64)
        ends, counted = np.cumsum(sizes), []

        def sizes_of(edges, wanted):
            cells = np.searchsorted(edges, places, "right") - 1
            total, n = np.bincount(cells, sizes, len(edges)), np.bincount(cells, minlength=len(edges))
            counted.append(int(wanted.sum()))
            return {k: (int(total[k]), int(n[k])) for k in np.flatnonzero(wanted & (n > 0))}

        cuts = sharding.search_cuts(sizes_of, places[sizes > sizes.sum() // sharding.CELLS], 40)
        filled = np.diff(np.concatenate([[0], ends])[np.append(np.searchsorted(places, cuts), len(places))], prepend=0)
        capacity = sharding.smallest_capacity(ends, 40)
        assert filled.max() == capacity
        whole = sharding.even_cuts(ends, 40, capacity)
        assert (np.searchsorted(places, cuts) == whole[:-1]).all()
        assert sum(counted) < 50_000 and len(counted) < 25


def test_shards_hold_every_document_once(spark):
    texts = [prose(k % 150, 20 + k % 40) for k in range(400)] + [None, ""]
    rows = sharding.assign(documents(spark, texts), 7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(402))
    for shard in range(7):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({(r.text_crc32, r.shard) for r in rows}) == len({r.text_crc32 for r in rows})


# --- token ids and token files


def test_token_ids_equal_the_tokenizer_and_decode(spark, odd):
    ranks = byte_bpe.default_ranks()
    tokenizer = tiktoken.Encoding("t", pat_str=byte_bpe.PRE_TOKEN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    found = by_id(byte_bpe.encode_and_verify(odd, ranks))
    for k, text in enumerate(ODD):
        ids = np.array(tokenizer.encode_ordinary(text or ""), "<u4").tobytes()
        assert found[k].ids_sha256 == hashlib.sha256(ids).hexdigest()
        assert found[k].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_token_files_stitch_documents_across_blocks(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 1000)
    ranks, folder = byte_bpe.default_ranks(), f"file://{tmp_path}/tokens"
    token_files.write_token_files(odd, folder, ranks)
    rows = token_files.count_documents(spark, folder).collect()
    encode = byte_bpe.word_encoder(ranks)
    want = [sum(len(encode(w)) for w in byte_bpe.split_words(t or "")) for t in ODD]
    assert sorted(r.n_tokens for r in rows) == sorted(want)


# --- language model


def test_monotone_sequences_give_back_their_values():
    make = np.random.default_rng(1)
    for top in (3, 500, 10**7):
        values = np.sort(make.integers(0, top, 2000))
        assert (ngram_model.monotone_at(ngram_model.encode_monotone(values), np.arange(2000)) == values).all()


def test_model_prefers_texts_like_those_it_has_seen(spark):
    model = ngram_model.train(documents(spark, [prose(k, 60) for k in range(120)] + [None, ""]).select("doc_id", "text"))
    known, new, strange = prose(7, 60), prose(900, 60), "zz yy xx " * 20
    scores = ngram_model.score_texts(model, [known, new, strange])
    assert scores["score"].is_monotonic_decreasing
    assert scores["score"][0] > scores["base_score"][0]
    assert scores["n_tokens"].tolist() == [61, 61, 61] and scores["n_known"].tolist() == [61, 61, 1]


def test_model_keeps_triples_that_were_seen_once(spark):
    texts = ["ba de fi", "ba de go", "ku de fi", "ku de go", "lam mer nos"]
    model = ngram_model.train(documents(spark, texts).select("doc_id", "text"))
    lines = [[*t.split(), "\n"] for t in texts]
    assert model.levels[2].n == len({x for w in lines for x in zip(w, w[1:], w[2:])})


# --- benchmark passages


def test_edited_passages_are_found_and_others_are_not(spark):
    passages = [(k, prose(700 + k, 30)) for k in range(6)] + [(6, None), (7, "short")]
    benchmark = spark.createDataFrame(passages, "item_id long, text string")
    edited = passages[1][1].replace("an", "on", 3).upper().replace(" ", ",\n")
    texts = [prose(1, 200) + " " + passages[0][1] + " " + prose(2, 50), edited, prose(4, 300), None, "", passages[2][1][:60]]
    found = decontamination.find_passages(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1)}
    assert {r.item_id: r.edits for r in found} == {0: 0, 1: 3}


def test_short_passages_are_found_with_fewer_edits(spark, caplog):
    short = {0: "Who was Nofi?", 1: "Where did Mernos go in spring?", 2: "Why is it so?", 3: "Who?"}
    benchmark = spark.createDataFrame(list(short.items()), "item_id long, text string")
    texts = [f"{prose(k, 60)} {short[k]} {prose(k + 9, 60)}" for k in range(4)] + ["where did Mernas go in spring", "who was Nefi", "Who was Nofi"]
    found = decontamination.find_passages(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(0, 0, 0), (1, 1, 0), (2, 2, 0), (4, 1, 1), (6, 0, 0)}
    assert "1 benchmark items" in caplog.text and "[3]" in caplog.text


# --- main text


def test_article_is_cut_from_its_surroundings(spark):
    article = [f"Title {prose(1, 4)}", prose(2, 40), f"Short &amp; {prose(3, 3)}", prose(4, 30)]
    html = (
        "<html><head><title>t</title><script>var a='<p>';</script></head><body><nav><ul><li><a href=x>Home</a></li></ul></nav>"
        "<div class='notice'>" + prose(8, 25) + f"</div><article><h1>{article[0]}</h1>" + "".join(f"<p>{p}\n</p>" for p in article[1:])
        + "<section class='comments'><p>" + prose(5, 30) + "</p></section></article><aside>" + prose(6, 30) + "</aside>"
        "<form>" + prose(7, 9) + "</form><footer>&copy; x</footer></body></html>"
    )
    pages = spark.createDataFrame([(1, "http://h/x", html), (2, None, None), (3, "http://h/y", "")], "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in main_text.extract(pages).collect()}
    assert texts == {1: "\n".join(article).replace("&amp;", "&"), 2: "", 3: ""}


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<div>", "<span>", ""])
def test_a_head_without_end_tag_ends_where_the_body_starts(start):
    blocks = main_text.read_blocks(f"<html><head><title>t</title>\n<style>p {{}}</style>{start}{prose(1, 30)}")
    assert [b.text for b in blocks] == [prose(1, 30)]


# --- all jobs on odd and empty tables, and the pipeline


@pytest.mark.parametrize("table", ["odd", "empty"])
def test_jobs_accept_odd_and_empty_tables(spark, request, table):
    docs = request.getfixturevalue(table)
    n = docs.count()
    assert quality_rules.judge(docs).count() == n
    assert license_scan.scan(docs).count() == n
    assert near_duplicates.near_duplicates(docs).count() == n
    assert personal_data.find(docs).count() == n
    assert sharding.assign(docs, 3).count() == n
    assert byte_bpe.encode(docs, byte_bpe.default_ranks()).count() == n
    if n:
        texts = docs.select("doc_id", "text")
        assert ngram_model.score(texts, ngram_model.train(texts)).count() == n


def test_pipeline_applies_every_decision(spark, tmp_path):
    passage = prose(500, 40)
    texts = [prose(1, 90), prose(1, 90) + " end", prose(2, 90) + " " + passage, prose(3, 90) + " mail me@ex.org", "too short", prose(4, 90)]
    documents(spark, texts).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    rows = by_id(corpus_pipeline.run(spark, str(tmp_path)))
    assert set(rows) == {0, 3, 5}
    assert byte_bpe.decoded(rows[3].ids, byte_bpe.default_ranks()).decode() == prose(3, 90) + " mail [EMAIL]"

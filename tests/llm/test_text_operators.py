"""Operators on texts, against plain versions over small tables made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodgeflow.llm.bpe import Decoder, Encoder, encoded, vocabulary
from lodgeflow.llm.html import extracted, main_text
from lodgeflow.llm.language import fit_languages, language_of
from lodgeflow.llm.passages import holder_matches, repeated_passages, without_repeats
from lodgeflow.llm.quality import fit_quality, quality_of
from lodgeflow.llm.simhash import near_duplicates, subtree_links

SCHEMA = "doc_id long, text string, lang string, source string, size string, bin string, fingerprint string"


def documents(spark, texts, langs=None):
    """Rows whose other columns have names that the operators use themselves."""
    rows = [(i, t, langs[i] if langs else None, f"s{i % 3}", "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sentence(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def words():
    rng = random.Random(5)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(3000)]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_equal_the_tokenizers_library(spark, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    reference = Tokenizer.from_file(path)
    reference.no_truncation()
    reference.no_padding()
    rng = random.Random(1)
    texts = [
        "", " \n", "The THEORY's cat, he'LL  say: ½ naïve ΟΔΟΣ İstanbul 123 日本語 🎉👩‍🔬", "<|endoftext|>a<|startoftext|> b", "a" * 3000,
        # Words far longer than the lookahead.
        *["".join(rng.choice("theinoransd") for _ in range(2500)) for _ in range(5)],
        *["".join(rng.choice(["é", "é", "th", "ing", " ", "!", "<", "|", " ", "ß"]) for _ in range(300)) for _ in range(20)],
    ]
    encoder, decoder = Encoder(vocabulary(path)), Decoder(vocabulary(path))
    for text in texts:
        packed = b"".join(encoder.encode(text))
        want = reference.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(packed, "<u4").tolist() == want
        # The decoder gives the same text whatever pieces it gets.
        pieces = [packed[i: i + 12] for i in range(0, len(packed), 12)]
        assert "".join(decoder.decode(pieces)) == reference.decode(want, skip_special_tokens=False)
    rows = documents(spark, [None, "", "plain text"]).select("doc_id", encoded(F.col("text"), path).alias("t")).orderBy("doc_id").collect()
    assert [r.t.n_tokens for r in rows] == [0, 0, len(reference.encode("plain text").ids)] and rows[0].t.decoded == ""


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_character_gives_the_tokens_of_the_tokenizers_library(file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    reference = Tokenizer.from_file(path)
    reference.no_truncation()
    reference.no_padding()
    encoder = Encoder(vocabulary(path))
    texts = [f"a{chr(c)}b{chr(c)}1 {chr(c)}" for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    wrong = [
        text for text, want in zip(texts, reference.encode_batch(texts, add_special_tokens=False))
        if np.frombuffer(b"".join(encoder.encode(text)), "<u4").tolist() != want.ids
    ]
    assert not wrong


def plain_fingerprint(text):
    found = (text or "").encode().lower().split()
    shingles = [b" ".join(found[i: i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_a_comparison_of_all_pairs(spark, words):
    rng = random.Random(2)
    base = [sentence(rng, words, 200) for _ in range(20)]
    texts = [None, "", "  ", "One", "one two", *base, *base[:5]]
    for text in base[:12]:
        changed = text.split()
        changed[rng.randrange(200)] = "new"
        texts.append(" ".join(changed))
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    got = {r.doc_id: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert [got[i].fingerprint & (2**64 - 1) for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == group
    assert near_duplicates(documents(spark, [])).count() == 0


def test_trie_walk_finds_every_near_pair():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 60, dtype=np.uint64)
    near = centres[:, None] ^ (np.uint64(1) << rng.integers(0, 64, (60, 40), dtype=np.uint64))
    prints = np.unique(np.concatenate([centres, near.ravel()]))
    a, b = subtree_links(prints, prints, 3)
    linked = dict(zip(a.tolist(), b.tolist()))
    pairs = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None]) <= 3)
    assert all(linked.get(int(prints[i]), prints[i]) == linked.get(int(prints[j]), prints[j]) for i, j in pairs)


def test_repeated_passages_are_found_and_cut(spark, words):
    rng = random.Random(4)
    passage = sentence(rng, words, 60)
    fuzzy = passage.split()
    fuzzy[30] = "altered"
    del fuzzy[45]
    own = [sentence(rng, words, 80) for _ in range(6)]
    short = sentence(rng, words, 30)
    texts = [
        f"{own[0]} {passage} end", f"{own[1]}\n{passage.upper()}  {own[2]}", " ".join([own[3], *fuzzy]), f"{short} {own[4]}",
        f"{own[5]} {short}", None, "", passage,
    ]
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert set(found) == {1, 2, 7} and {r.first_id for r in found.values()} == {0}
    assert (found[1].start_word, found[1].n_words, found[1].first_start_word, found[1].similarity) == (80, 60, 80, 1.0)
    assert found[2].start_word == 80 and found[2].n_words >= 58 and found[2].similarity < 1
    kept = {r.doc_id: r.text for r in without_repeats(docs, repeated_passages(docs)).collect()}
    assert kept[1].split() == f"{own[1]} {own[2]}".split() and 7 not in kept
    assert {i: kept[i] for i in (0, 3, 4, 5, 6)} == {i: texts[i] for i in (0, 3, 4, 5, 6)}
    assert repeated_passages(documents(spark, [])).count() == 0


def test_passages_are_found_beside_documents_that_hold_parts_of_them(spark, words):
    rng = random.Random(8)
    passage = sentence(rng, words, 60)
    part = " ".join(passage.split()[8:52])
    texts = [f"{sentence(rng, words, 80)} {p} {sentence(rng, words, 80)}" for p in (part, passage, passage)]
    found = repeated_passages(documents(spark, texts)).collect()
    assert [(r.doc_id, r.first_id, r.start_word, r.n_words) for r in found] == [(2, 1, 80, 60)]


def test_a_loose_match_hides_no_passage_inside_it(spark, words):
    """The first document shares five words in every twenty with the last one, the second a whole passage."""
    rng = random.Random(9)
    last = sentence(rng, words, 200).split()
    loose = [w if i % 20 < 5 else rng.choice(words) for i, w in enumerate(last)]
    second = f"{sentence(rng, words, 80)} {' '.join(last[70:130])} {sentence(rng, words, 80)}"
    found = repeated_passages(documents(spark, [" ".join(loose), second, " ".join(last)])).collect()
    assert [(r.doc_id, r.first_id, r.start_word, r.n_words) for r in found] == [(2, 1, 70, 60)]


@pytest.mark.parametrize("length, every", [(60, 10), (60, 7), (100, 6)])
def test_passages_with_evenly_spread_changes_are_found(spark, words, length, every):
    rng = random.Random(10)
    texts = []
    for _ in range(100):
        passage = sentence(rng, words, length).split()
        changed = [f"new{rng.random()}" if i % every == every - 1 else w for i, w in enumerate(passage)]
        texts += [f"{sentence(rng, words, 80)} {' '.join(p)} {sentence(rng, words, 80)}" for p in (passage, changed)]
    found = {(r.doc_id, r.first_id) for r in repeated_passages(documents(spark, texts)).collect()}
    assert found == {(i + 1, i) for i in range(0, 200, 2)}


@pytest.mark.parametrize("size", [1, 400])
def test_seeds_match_the_first_and_the_last_document_before(size):
    rng = np.random.default_rng(size)
    seed, doc, at = rng.integers(0, 60, size, dtype=np.uint64), rng.integers(0, 9, size), rng.permutation(size)
    places = {}
    for s, d, a in sorted(zip(seed.tolist(), doc.tolist(), at.tolist())):
        places.setdefault(s, {}).setdefault(d, []).append(a)
    want = []
    for found in places.values():
        held = list(found)
        for i, d in enumerate(held if len(held) > 1 else []):
            for to, later in {(held[0], 0), (held[max(i - 1, 0)], 2 * (i > 1))}:
                want += [(d, to, a, found[to][0], later + (len(found[d]) > 1)) for a in found[d]]
    assert sorted(zip(*(c.tolist() for c in holder_matches(seed, doc, at)))) == sorted(want)


@pytest.mark.parametrize("elsewhere", [0, 0.5, 1])
def test_changed_passages_are_found_wherever_their_parts_stand(spark, words, elsewhere):
    """Of the runs of words between the changes, some or all stand in earlier documents, too."""
    rng = random.Random(11)
    passages = [sentence(rng, words, 80).split() for _ in range(60)]
    runs = [p[i: i + 9] for p in passages for i in range(0, 80, 10) if rng.random() < elsewhere]
    rng.shuffle(runs)
    parts = [" ".join(f"{sentence(rng, words, 12)} {' '.join(r)}" for r in runs[i: i + 8]) for i in range(0, len(runs), 8)]
    changed = [[f"new{rng.random()}" if i % 10 == 9 else w for i, w in enumerate(p)] for p in passages]
    texts = [*parts, *(f"{sentence(rng, words, 60)} {' '.join(p)} {sentence(rng, words, 60)}" for p in passages + changed)]
    found = {(r.doc_id, r.first_id) for r in repeated_passages(documents(spark, texts)).collect()}
    wanted = {(len(parts) + 60 + i, len(parts) + i) for i in range(60)}
    assert found <= wanted and len(found) >= 0.9 * len(wanted)


def test_language_is_learnt_from_letters(spark):
    rng = random.Random(6)
    parts = {"aa": ["bano", "lumi", "tero", "sani"], "bb": ["schk", "wurz", "grum", "pfel"]}
    texts = ["".join(rng.choice(parts[lang]) + rng.choice(["", " "]) for _ in range(60)) for lang in ("aa", "bb") * 40]
    docs = documents(spark, texts, ["aa", "bb"] * 40)
    filters = fit_languages(docs)
    odd = documents(spark, [None, "", "123 !?", texts[0] * 2000, texts[1], "日本"])
    got = [tuple(r.l) for r in odd.select("doc_id", language_of(filters, F.col("text")).alias("l")).orderBy("doc_id").collect()]
    assert [lang for lang, _ in got[:5]] == ["und", "und", "und", "aa", "bb"]
    assert got[3][1] > 0.9 and got[5][1] == 0 and got[5][0] in ("aa", "bb")
    nothing = fit_languages(docs.where("false"))
    assert odd.select(language_of(nothing, F.col("text"))["lang"]).distinct().collect()[0][0] == "und"


def test_quality_separates_held_out_texts(spark, words):
    rng = random.Random(7)
    good = [sentence(rng, words, 50).capitalize() + "." for _ in range(60)]
    bad = [" | ".join(rng.choice(words).upper() + "!!" for _ in range(50)) for _ in range(60)]
    docs = documents(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120) if i % 3] + [(121, None)], "doc_id long, quality int")
    scores = docs.select("doc_id", quality_of(fit_quality(docs, labels), F.col("text")).alias("s")).collect()
    assert all((r.s >= 0.5) == (r.doc_id < 60) for r in scores if r.doc_id < 120)
    assert all(0 <= r.s <= 1 for r in scores)
    assert docs.select(quality_of(fit_quality(docs, labels.where("false")), F.col("text"))).distinct().first()[0] == 0.5


def test_main_text_leaves_page_furniture(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy this, now.</div>"
        "<article><h1>Head</h1><p>First &amp; long,\n  with <b>bold</b>ness, and more.<p>Second.<ul><li>one<li>two</ul><script>x='</p>'</script></article>"
        "<div id='comments'><p>Nice, very nice, thanks a lot.</p></div><footer>&copy; us</footer></body></html>"
    )
    assert main_text(page) == "Head First & long, with boldness, and more. Second. one two"
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "a  b"), (4, "<p"), (5, page)], "page_id long, html string")
    got = [r.text for r in rows.select("page_id", extracted(F.col("html")).alias("text")).orderBy("page_id").collect()]
    assert got == ["", "", "a b", "<p", main_text(page)]


@pytest.mark.parametrize("article", [
    "<div class='lead'>A short lead.</div><p>{story}</p>",
    "<p>{story}</p><div>A last word</div>",
    "<header><h1>Head</h1></header><div class='text'><p>{story}</p></div>",
    "<p>{story}</p><section id='related-work'><h2>Related work</h2><p>{story}</p></section>",
    "<p>{story}</p><section id='discussion'><p>{story}</p></section><ul><li><a href='/'>A source</a></li></ul>",
])
@pytest.mark.parametrize("around", ["<article>{}</article>", "<main>{}</main>"])
def test_main_text_keeps_the_whole_article(article, around):
    story = "A long story, told in full. " * 20
    article = article.format(story=story)
    furniture = "<div class='related'><a href='/'>More</a></div><aside>Aside.</aside><div class='comment-list'><p>Nice, very nice.</p></div>"
    page = f"<body><nav><a href='/'>Home</a></nav>{around.format(article + furniture)}<div class='ad'>Buy.</div></body>"
    assert main_text(page) == " ".join(re.sub("<[^>]*>", " ", article).split())


def test_main_text_of_a_page_that_marks_no_article():
    story = "A long story, told in full. " * 20
    page = (
        f"<body><div><a href='/'>Home</a> <a href='/b'>Blog</a></div><h1>Head</h1><div id='c'><div>A lead</div><p>{story}</p>"
        f"<p>{story}</p><div>The end</div></div><div>Some company</div></body>"
    )
    assert main_text(page) == f"Head A lead {story}{story}The end"


def test_short_article_beside_a_long_footer():
    page = f"<body><article><h1>Head</h1><p>Short.</p></article><footer>{'Rights, reserved. ' * 20}</footer></body>"
    assert main_text(page) == "Head Short."


@pytest.mark.parametrize("part", ["<div>", "<a b=\"", "<a '\">", "<p><td>", "</b></div>", "<script ", "<nav>x", "<!-- ", "<ul><li>x", "<", "<div id='a b'>x."])
def test_hostile_pages_take_time_in_proportion(part):
    start = time.process_time()
    main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 20


@pytest.mark.parametrize("opened, closed", [
    ("<div class='no-sidebar'>", "</div>"), ("<div id='content-with-sidebar'>", "</div>"), ("<form action='/'>", "</form>"),
    ("<form><div class='no-sidebar'>", "</div></form>"),
])
def test_main_text_is_kept_in_elements_named_like_furniture(opened, closed):
    story = "A long story, told in full. " * 20
    page = f"<body>{opened}<nav><a href='/'>Home</a></nav><div><p>{story}</p></div><div class='sidebar'><p>Also, read this.</p></div>{closed}</body>"
    assert main_text(page) == story.strip()
    comments = f"<div class='comments'><p>{'Nice, very nice. ' * 60}</p></div>"
    assert main_text(f"<body><div><p>{story}</p></div>{comments}</body>") == story.strip()
    assert main_text(f"<body>{opened}<div><p>{story}</p></div>{comments}{closed}</body>") == story.strip()

"""Text operators against plain definitions, on small rows with odd values.

All texts, labels and quotes here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from pointscope.llm import html_text, language_id, packing, quality_classifier, quality_rules, token_counts
from pointscope.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from pointscope.llm.quotations import parse_message, quoted_conversations
from pointscope.llm.text_statistics import STATISTICS, text_statistics

ODD_TEXTS = [None, "", " \t\n", "one", "a b", "a b c", "A b c a B c", "x\x85y z", "é 中 🦄 é 中 🦄 é", "same\nsame\n\nsame \n", "#" * 5000, "w " * 4000]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 100 else None
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(repeated) if repeated is not None else len(words)


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_statistics_follow_their_definition(text):
    assert text_statistics(text)[:5] == plain_statistics(text)


@pytest.fixture(scope="module")
def corpus(spark):
    """Good prose, symbol-ridden junk and odd rows, with a clashing column."""
    rows = []
    for i in range(400):
        words = [f"{'lorem ipsum dolor sit amet magna'.split()[(i * 7 + k * k) % 6]}{(i * k) % 997}" for k in range(60 + i % 40)]
        bad = i % 10 == 0
        rows.append((i, " ".join(w + ("###" if bad else "") for w in words), "la" if i % 2 else None, int(not bad), "clash"))
    rows += [(1000 + k, t, None, None, "clash") for k, t in enumerate(ODD_TEXTS)] + [(None, "no id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, kept string").cache()


def test_quality_rules_keep_good_and_reject_junk(corpus):
    labels = corpus.select("doc_id", "quality")
    rules = quality_rules.fit_quality_rules(corpus, labels)
    got = {(r.doc_id, r.text): r for r in quality_rules.apply_quality_rules(corpus, rules).collect()}
    assert len(got) == corpus.count()
    for row in got.values():
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
        assert row.kept == (row.quality == 1)


def test_every_good_document_counts_for_the_limits(corpus):
    """However few documents the trees split, no rule rejects more good ones than it may."""
    for rows in (20, 100):
        rules = quality_rules.fit_quality_rules(corpus, corpus.select("doc_id", "quality"), sample_rows=rows, good_loss=0.0)
        assert quality_rules.apply_quality_rules(corpus, rules).where("quality = 1 and not kept").count() == 0


def test_quality_rules_without_labels_only_apply_fixed_limits(corpus):
    rules = quality_rules.fit_quality_rules(corpus, corpus.select("doc_id", "quality").limit(0))
    assert quality_rules.apply_quality_rules(corpus, rules).where("kept = base_failed").count() == 0


def test_classifier_separates_held_out_rows(corpus):
    labels = corpus.where("doc_id % 3 != 1").select("doc_id", "quality")
    model = quality_classifier.fit_quality_classifier(corpus, labels)
    got = corpus.select("doc_id", "quality", quality_classifier.quality_score(model, "text").alias("score"))
    assert got.where("score is null or score < 0 or score > 1").count() == 0
    assert got.where("doc_id % 3 = 1 and quality is not null and (score >= 0.5) != (quality = 1)").count() == 0


def test_languages_on_unseen_and_odd_texts(spark):
    samples = {"en": "the cat and the dog were with that other thing", "de": "der hund und die katze sind nicht in dem haus"}
    rows = [(i, " ".join(text.split()[i % 5 :] + text.split()[: i % 7]), lang) for lang, text in samples.items() for i in range(40)]
    docs = spark.createDataFrame([(k, t, x) for k, (_, t, x) in enumerate(rows)], "doc_id long, text string, lang string")
    model = language_id.fit_language_model(docs)
    got = model.predict(["the dog and the cat were with that thing", "die katze und der hund sind nicht in dem haus", "Ωμέγα Ψυχή", "", None, "12 !"])
    assert got.lang_pred.tolist()[:2] == ["en", "de"] and not got.rejected[:2].any()
    assert got.rejected[2:].all() and got.lang_pred.tolist()[3:] == ["und"] * 3
    assert language_id.fit_language_model(docs.limit(0)).predict(["the dog"]).rejected.all()


def test_an_unknown_language_in_known_letters_is_rejected(spark):
    words = {
        "en": "the and that with have this from they would there their what about which when make like time just know people into year your good some could them other than then",
        "de": "der und die nicht mit sich auch eine werden haben einen wurde sind noch einem schon wenn über aber durch mehr immer zwischen unter gegen jetzt wieder dieser kein zum",
        "fr": "les des une dans pour qui que sur pas plus avec son sont mais comme tout nous leur bien être deux même aussi cette fait entre sans après vous où",
        "es": "los las una por con para como pero sus más este porque cuando muy sin sobre también hasta hay donde quien desde todo nos durante todos uno les contra otros",
    }
    rng = random.Random(3)

    def texts(lang: str, n: int) -> list[str]:
        return [" ".join(rng.choices(words[lang].split(), k=rng.choice([2, 5, 30, 100]))) for _ in range(n)]

    rows = [(text, lang) for lang in ("en", "de", "fr") for text in texts(lang, 200)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    model = language_id.fit_language_model(docs)
    assert model.predict(texts("es", 200)).rejected.mean() > 0.95
    for lang in ("en", "de", "fr"):
        assert model.predict(texts(lang, 200)).rejected.mean() < 0.03


def test_packing_places_every_word_without_conflicts(spark):
    rows = [(i, [5, 60, 100, 101, 350, 0, None][i % 7], None if i % 11 == 0 else f"s{i % 3 and i % 9}", i // 4) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, n_words long, source string, cluster long")
    got = packing.pack_documents(docs, 100).join(docs.select("doc_id", "source", "cluster", F.coalesce("n_words", F.lit(0)).alias("total")), "doc_id").toPandas()
    assert got.groupby("bin_id").n_words.sum().max() <= 100
    assert (got.groupby("doc_id").n_words.sum() == got.groupby("doc_id").total.first()).all() and got.doc_id.nunique() == 600
    assert not got.duplicated(["bin_id", "cluster"]).any()
    assert not got[got.source.notna()].duplicated(["bin_id", "source"]).any()
    assert packing.pack_documents(docs.limit(0), 100).count() == 0


def test_best_fit_takes_the_tightest_compatible_bin():
    pieces = [(60, 0, 0), (50, 0, 1), (40, 0, 2), (40, 1, 3), (30, 2, 0)]
    assert packing.best_fit(pieces, 100) == [0, 1, 2, 0, 1]


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><div id="cookie-notice">We use cookies</div>
<ul><li><a href=1>Home</a></li><li><a href=2>News</a></li></ul><div id="content"><h1>Title &amp; more</h1>
<p>First   para with <a href="x">link</a><p>Second &lt;b&gt;<div class="ad">Buy now</div><p>Short.</div>
<section class="comments"><p>a great post, really a great post</p></section><script>var x = "</p>";</script><footer>c</footer>"""


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (PAGE, "Title & more\nFirst para with link\nSecond <b>\nShort."),
        ("<article><header><h1>H</h1></header>A<br>B" + "<div class=ad>x</div>" * 5 + "<p>C</article>after", "H\nA B\nC"),
        ("plain a < b", "plain a < b"),
        ('<p title="a>b">unclosed "quote', 'unclosed "quote'),
        ("<nav>menu</nav>", ""),
        ("", ""),
        (None, ""),
    ],
)
def test_main_text_of_pages(page, text):
    assert html_text.main_text(page) == text


@pytest.fixture(scope="module")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


SPACED = ["  two  spaces ", "tab\t\n  x", "a\x1cb !\x1c c", "a<|endoftext|>b <|endof", "don't  stop\n\n\nnow", "▁mark ▁▁▁x", "🦄é中" * 50, "   "]


def test_token_counts_equal_the_tokenizer_and_fill_the_cache(spark, tokenizers_dir, scratch):
    from tokenizers import Tokenizer

    path, cache = os.path.join(tokenizers_dir, "byte_bpe_50k.json"), os.path.join(scratch, "counts")
    texts = ODD_TEXTS + SPACED + ["one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(path)
    expected = {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)}
    for _ in range(2):
        assert {r[0]: (r[1], r[2]) for r in token_counts.count_tokens(docs, path, cache).collect()} == expected
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts})


def test_pieces_equal_the_library_and_round_trip(spark, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    with open(path, "rb") as f:
        codec = PieceCodec(f.read())
    texts = [t for t in ODD_TEXTS + SPACED if t] + [" " * n + "word" for n in (17, 200, 331)] + ["0f3a" * 20_000]
    rng = random.Random(3)
    spelt = "".join(rng.choice(["the", "and", "of", "x", "er", "中", "0f", " in"[1:]]) for _ in range(700))
    texts += [f"a{' ' * n}{w}" for n in (2, 3, 5, 8, 16, 17, 40, 333) for w in (spelt, "theandof" * 30, "th", "é" * 200, "-" * 150)]
    assert [x.tolist() for x in codec.encode(texts)] == codec.processor.encode(texts)
    assert len(codec.encode(["  " + "theandof" * 25_000])[0]) > 25_000  # in seconds, not hours
    docs = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    back = decode_pieces(encode_pieces(docs, path), path, text="back")
    assert back.where("coalesce(text, '') != back").count() == 0


def test_quotes_are_parsed_by_level():
    own, said, quoted = parse_message("Ann wrote:\n> Fine  with\n> me. Yes.\n>> Shall we?\n\nGood.")
    assert own == "Good." and len(said) == 1
    sentence = xxhash.xxh64_intdigest("fine with me.")
    assert [level for level, _ in quoted] == [1, 1, 2] and quoted[0][1] % 2**64 == sentence
    assert parse_message(None) == ("", [], [])


def test_replies_follow_the_message_they_quote(spark):
    rows = [
        (1, 0, "user", "Where is it?"),
        (1, 1, "bot", "> Where is it?\nOn the table."),
        (1, 2, "user", "A new question."),
        (1, 3, "bot", "> On the table.\n>> Where is it?\nThanks."),
        (1, 3, "bot", "> On the table.\n>> Where is it?\nThanks."),
        (2, 0, "user", "> Where is it?\nQuoted from elsewhere."),
        (2, 1, None, None),
        (None, None, "user", "lost"),
    ]
    got = quoted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.conv_id, r.turn, r.reply_to, r.thread, r.depth, r.text) for r in got if r.conv_id] == [
        (1, 0, None, 0, 0, "Where is it?"),
        (1, 1, 0, 0, 1, "On the table."),
        (1, 3, 1, 0, 2, "Thanks."),
        (1, 2, None, 2, 0, "A new question."),
        (2, 0, None, 0, 0, "Quoted from elsewhere."),
        (2, 1, None, 1, 0, ""),
    ]
    assert len(got) == 7


def test_every_message_of_a_turn_is_kept_and_can_be_answered(spark):
    rows = [
        (1, 0, "user", "Is it open?"),
        (1, 0, "guest", "How much is it?"),
        (1, 0, "guest", "How much is it?"),
        (1, 1, "bot", "> How much is it?\nTen."),
        (1, 1, "bot", "> Is it open?\nYes."),
        (1, None, "user", "No turn."),
        (1, None, "guest", "No turn."),
        (1, None, "user", "No turn either."),
    ]
    got = quoted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    ids = {r.message_id: r.text for r in got}
    assert len(ids) == len(got) == 7
    assert sorted((r.role, r.text) for r in got if r.turn is None) == [("guest", "No turn."), ("user", "No turn either."), ("user", "No turn.")]
    assert {r.text: (r.role, ids.get(r.reply_to_id), ids[r.thread_id], r.depth) for r in got if r.turn is not None} == {
        "Is it open?": ("user", None, "Is it open?", 0),
        "How much is it?": ("guest", None, "How much is it?", 0),
        "Ten.": ("bot", "How much is it?", "How much is it?", 1),
        "Yes.": ("bot", "Is it open?", "Is it open?", 1),
    }


def test_a_deeper_quote_links_when_the_shallower_finds_nothing(spark):
    rows = [
        (1, 0, "user", "Is it open?"),
        (1, 1, "bot", "> Is it open?"),
        (1, 2, "user", ">> Is it open?\nAnybody?"),
        (1, 3, "bot", "> Anybody?\n>>> Is it open?\n>>> Is it open?\nYes."),
        (1, 4, "user", "> A lost message.\n>> Anybody?\nSo?"),
    ]
    got = quoted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.turn: (r.reply_to, r.reply_level, r.thread) for r in got} == {0: (None, None, 0), 1: (0, 1, 0), 2: (0, 2, 0), 3: (2, 1, 0), 4: (2, 2, 0)}


def test_statistics_names_match():
    assert len(text_statistics("x")) == len(STATISTICS)

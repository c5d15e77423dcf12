"""Operators on training documents against plain Python versions, on small invented texts with odd rows."""

import random
import re
import zlib
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablelab.llm.decontamination import benchmark_passages
from tablelab.llm.language_id import fit_languages, identify
from tablelab.llm.line_quality import judge_quality
from tablelab.llm.main_text import ARTICLE, CONTENT_NAMES, NEVER, OTHER_NAMES, PageModel, extract_main_text, fit_pages, main_text
from tablelab.llm import near_duplicates as near_duplicates_module
from tablelab.llm.near_duplicates import near_duplicates
from tablelab.llm.personal_data import hide_personal_data, pseudonym, pseudonymise
from tablelab.llm.piece_codec import cut_stretches, default_model, encode_and_decode
from tablelab.llm.repeated_passages import remove_repeats
from tablelab.llm.shared_passages import shared_passages
from tablelab.llm.toxicity import common_terms, fit_examples, nearest, score_toxicity, term_counts, unit_vectors
from tablelab.llm.words import SpanHasher, text_buffer

SCHEMA = "doc_id long, text string, lang string, source string, pieces string, n_hidden string, suffix string, bands string"
KEY = bytes(range(32))
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(seed: int, size: int) -> list[str]:
    chance = random.Random(seed)
    return ["".join(chance.choice("abcdefghij") for _ in range(3)) for _ in range(size)]


@pytest.fixture(scope="module")
def rows():
    base = invented(1, 120)
    edited = [*base[:60], "other", *base[61:]]
    texts = [
        " ".join(base), " ".join(edited), " ".join(base).upper(), " ".join([*invented(2, 30), *base[20:90], *invented(3, 30)]),
        None, "", " \n\t ", "one two", "One  two", " ".join(invented(4, 200)), "ha " * 300, "a\x0bb\x1fc é€ ▁x <s>\n\n b",
    ]
    return [(at, text, "en", "host", "p", "n", "s", "b") for at, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    sets = {}
    for doc, text, *_ in rows:
        words = WORD.findall((text or "").lower())
        sets[doc] = {tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set()
    group = {doc: doc for doc in sets}
    for one, two in combinations(sets, 2):
        if sets[one] and 100 * len(sets[one] & sets[two]) >= 85 * len(sets[one] | sets[two]):
            low, high = sorted((group[one], group[two]))
            group = {doc: low if own == high else own for doc, own in group.items()}
    found = near_duplicates(docs, 85).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in found} == {
        doc: (len(own), group[doc], doc == group[doc]) for doc, own in sets.items()
    }
    assert near_duplicates(empty).count() == 0


def test_looser_copies_of_a_large_group_are_linked(spark, monkeypatch):
    """Each text differs from its neighbours in one more place; small blocks make many pairs of blocks. Made up for the test."""
    monkeypatch.setattr(near_duplicates_module, "BLOCK", 3)
    base, texts = invented(7, 200), []
    for at in range(40):
        words = base.copy()
        for place in range(0, 5 * at, 5):
            words[place % 200] = f"w{place}"
        texts.append(words)
    texts += [[*base[:190], *invented(at, 10)] for at in range(50, 70)]
    sets = [{tuple(words[at : at + 5]) for at in range(len(words) - 4)} for words in texts]
    component = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if own == high else own for own in component]
    docs = spark.createDataFrame([(at, " ".join(words)) for at, words in enumerate(texts)], "doc_id long, text string")
    assert {row.doc_id: row.component_id for row in near_duplicates(docs).collect()} == dict(enumerate(component))


def test_repeats_are_removed_word_by_word(docs, rows, empty):
    seen, want = set(), {}
    for doc, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - 19):
            run = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if run in seen else set()
            seen.add(run)
        want[doc] = " ".join(word for at, word in enumerate(words) if at not in gone)
    assert {row.doc_id: row.text for row in remove_repeats(docs).collect()} == want
    assert remove_repeats(empty).count() == 0


def test_shared_passages_span_documents_only(docs, empty):
    found = {row.doc_id: (row.begin, row.end) for row in shared_passages(docs).collect() if row.doc_id == 3}
    assert found == {3: (30, 100)}
    assert {row.doc_id for row in shared_passages(docs).collect()} == {0, 1, 3}
    assert shared_passages(empty).count() == 0


def test_shared_passages_are_found_among_common_words(spark):
    """Two texts share the words before a line that many others have too, which sorts the others between them."""
    line, shared = invented(2149, 12), invented(51, 45)
    texts = {at: [*invented(100 + at, 60), *line, *invented(1000 + at, 60)] for at in range(300)}
    for at in range(300, 340):
        texts[at] = [word for other in range(52, 72) for word in (*invented(other, 12), *invented(100 * at + other, 20))]
    for at in (20, 250):
        texts[at] = [*shared, *line[:6], *invented(1000 + at, 1)]
    runs = {at: {tuple(words[i : i + 50]) for i in range(len(words) - 49)} for at, words in texts.items()}
    assert runs[20] & runs[250]
    docs = spark.createDataFrame([(at, " ".join(words)) for at, words in texts.items()], "doc_id long, text string")
    found = {(row.doc_id, row.begin, row.end, row.other_id) for row in shared_passages(docs).collect()}
    assert found == {(20, 0, 51, 250), (250, 0, 51, 20)}


def test_quality_counts(docs, rows, empty):
    found = {row.doc_id: row for row in judge_quality(docs).collect()}
    for doc, text, *_ in rows:
        words, places = WORD.findall(text or ""), {}
        for at in range(len(words) - 2):
            places.setdefault(tuple(words[at : at + 3]), []).append(at)
        repeated = {at + step for own in places.values() if len(own) > 1 for at in own for step in range(3)}
        assert (found[doc].n_words, found[doc].word_chars, found[doc].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert judge_quality(empty).count() == 0


def test_lines_common_on_a_host_deplete_documents(spark):
    body = "\n".join(" ".join(invented(20 + line, 30)) for line in range(4))
    docs = spark.createDataFrame([(at, body, "host") for at in range(30)] + [(99, " ".join(invented(5, 80)), "host")], "doc_id long, text string, source string")
    assert {row.doc_id for row in judge_quality(docs, max_documents=20).where("kept").collect()} == {0, 99}


def test_benchmark_copies_with_edits_are_found(spark, docs, empty):
    item = invented(1, 120)[30:75]
    edited = [word if at % 9 else "changed" for at, word in enumerate(item)]
    more = docs.union(spark.createDataFrame([(50, " ".join([*invented(7, 40), *edited, *invented(8, 40)]), *["x"] * 6)], SCHEMA))
    tests = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = {row.doc_id: row.score for row in benchmark_passages(more, tests).collect()}
    assert set(found) == {0, 1, 2, 3, 50}
    assert found[0] == 1 and found[50] < 1
    assert benchmark_passages(empty, tests).count() == 0
    assert benchmark_passages(docs, tests.limit(0)).count() == 0


def test_languages_are_told_apart(spark, empty):
    sounds = {"aa": "ka ne to mi su ra".split(), "bb": "strin gruf blen twerp".split()}
    chance = random.Random(3)
    rows = [(at, " ".join("".join(chance.choices(own, k=2)) for _ in range(40)), lang) for at in range(60) for lang, own in sounds.items()]
    docs = spark.createDataFrame([(at, *row[1:]) for at, row in enumerate(rows)] + [(900, None, "aa"), (901, "12 !?", None)], "doc_id long, text string, lang string")
    models = fit_languages(docs.where("doc_id < 80"))
    found = {row.doc_id: row for row in identify(models, docs).collect()}
    assert all(found[at].lang_pred == lang for at, (_, _, lang) in enumerate(rows))
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[901].rejected
    assert identify(models, empty).count() == 0
    assert {row.lang_pred for row in identify(fit_languages(docs.limit(0)), docs).collect()} == {"und"}


def test_texts_in_an_unlearned_language_are_rejected(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("length(text) > 50").repartition(4).persist()
    for left_out in ("de", "fr"):
        models = fit_languages(docs.where(F.col("lang") != left_out))
        shares = dict(identify(models, docs).join(docs, "doc_id").groupBy(F.col("lang") == left_out).agg(F.avg(F.col("rejected").cast("int"))).collect())
        assert shares[True] >= 0.9 and shares[False] <= 0.01
    docs.unpersist()


def test_toxic_words_decide(spark, empty):
    """The words `blurgh` and `zonk` stand for insults; they are made up for the test."""
    rows = [(at, " ".join(invented(at, 60) + (["blurgh", "Zonk!"] if at % 4 == 0 else [])), int(at % 4 == 0)) for at in range(200)]
    docs = spark.createDataFrame([row[:2] for row in rows] + [(900, None)], "doc_id long, text string")
    index = fit_examples(docs, spark.createDataFrame([(row[0], row[2]) for row in rows[:120]], "doc_id long, toxic int"))
    found = {row.doc_id: row.score for row in score_toxicity(index, docs).collect()}
    assert all((found[doc] >= 0.3) == bool(toxic) for doc, _, toxic in rows)
    assert 0 <= found[900] < 0.3
    assert score_toxicity(index, empty).count() == 0


def test_pseudonyms_are_one_to_one_and_keep_their_format(spark, docs, empty):
    """All personal data here are made up for the test."""
    for size in (2, 7, 365):
        found = [pseudonym(value, size, KEY) for value in range(size)]
        assert sorted(found) == list(range(size)) and all(value != own for value, own in enumerate(found))
    text = "card 4111 1111 1111 1111, born 1980-02-29, ann@site.example, +1 (212) 555-0100, not 1234 or 2020-02-30"
    hidden, count = hide_personal_data(text, KEY)
    assert count == 4 and re.sub(r"[a-z]", "a", re.sub(r"\d", "9", hidden)) == re.sub(r"[a-z]", "a", re.sub(r"\d", "9", text))
    assert hidden.endswith("not 1234 or 2020-02-30") and hide_personal_data("ann@site.example", KEY)[0] in hidden
    assert {row.doc_id: row.text for row in pseudonymise(docs, KEY).collect()} == {row.doc_id: row.text for row in docs.collect()}
    assert pseudonymise(empty, KEY).count() == 0


def test_a_date_has_one_pseudonym_however_it_is_written():
    seen = set()
    for number in range(0, 1_500, 7):
        day = date(1989, 11, 3) + timedelta(number)
        forms = [f"{day:%Y-%m-%d}", f"{day:%m/%d/%Y}", f"{day.month}.{day.day}.{day.year}"] + [f"{day:%d/%m/%Y}"] * (day.day > 12)
        hidden = [hide_personal_data(f"on {form}.", b"k" * 32)[0][3:-1] for form in forms]
        fresh = date.fromisoformat(hidden[0])
        assert [int(part) for part in hidden[2].split(".")] == [fresh.month, fresh.day, fresh.year]
        assert hidden[1] == f"{fresh:%m/%d/%Y}" and hidden[3:] == [f"{fresh:%d/%m/%Y}"] * (day.day > 12) and fresh != day
        seen.add(fresh)
    assert len(seen) == len(range(0, 1_500, 7))


def test_a_rare_toxic_word_counts(spark):
    """`blurgh` and `zonk` stand for insults, and `zonk` is the rare one; both are made up for the test."""
    words = {at: "zonk" if at % 40 == 0 else "blurgh" for at in range(0, 200, 4)}
    rows = [(at, " ".join([*invented(at, 60), words.get(at, "fine")]), int(at in words)) for at in range(200)]
    docs = spark.createDataFrame([*(row[:2] for row in rows), (900, "zonk " + " ".join(invented(900, 20)))], "doc_id long, text string")
    index = fit_examples(docs, spark.createDataFrame([(row[0], row[2]) for row in rows[:120]], "doc_id long, toxic int"))
    found = {row.doc_id: row for row in score_toxicity(index, docs).collect()}
    assert all(found[doc].score >= 0.3 for doc in (120, 160, 900))
    assert set(found[900].evidence) == {0, 40, 80}


def test_nearest_examples_match_a_full_comparison(spark):
    """`blurgh` stands for an insult and is made up for the test, like all other words."""
    texts = [" ".join([*invented(at, at % 80), *["the"] * (at % 3), *["blurgh"] * (at % 7 == 0)]) for at in range(700)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    index = fit_examples(docs, spark.createDataFrame([(at, int(at % 7 == 0)) for at in range(600)], "doc_id long, toxic int"))
    common = common_terms(index)
    filled = (common.table > 0).mean(axis=1)
    assert len(filled) and filled.min() > 1 / 16, "a term of few entries is read from its list, not compared with every text"

    vectors = unit_vectors(term_counts(index.hashes, pa.array(texts)), index.weights, len(texts))
    ours, theirs = np.zeros((len(texts), len(index.hashes))), np.zeros((len(index.hashes), len(index.votes)))
    ours[vectors.row, vectors.term] = vectors.value
    theirs[np.repeat(np.arange(len(index.hashes)), np.diff(index.starts)), index.entries] = index.values
    cosines = ours @ theirs
    for count in (1, 15, 2_000):
        found, entries = nearest(index, common, vectors, len(texts), count)
        assert np.allclose(found, -np.sort(-cosines, axis=1)[:, :count], atol=1e-5)
        row, rank = np.nonzero(entries >= 0)
        assert np.allclose(cosines[row, entries[row, rank]], found[row, rank], atol=1e-5)
        assert all(len(set(own[own >= 0])) == (own >= 0).sum() for own in entries)


@pytest.mark.parametrize(
    "text",
    [
        "{} 12/27", "{} 123", "12 {}", "1234 {} 1234", "{}-123", "{} 12/27 123", "7 {} 555-123-4567",
    ],
)
@pytest.mark.parametrize("card", ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111", "3782 822463 10005"])
def test_cards_beside_other_numbers_are_hidden(text, card):
    # The card numbers are well-known test numbers, and the texts are made up.
    hidden, _ = hide_personal_data(text.format(card), KEY)
    alone, _ = hide_personal_data(card, KEY)
    assert alone != card and alone in hidden and card not in hidden


def test_pieces_decode_to_the_text(docs, rows, empty):
    model = default_model()
    plain = {row.doc_id: row for row in encode_and_decode(docs, model, dropout=0).collect()}
    varied = {row.doc_id: row for row in encode_and_decode(docs, model, dropout=0.3).collect()}
    for doc, text, *_ in rows:
        assert plain[doc].decoded == varied[doc].decoded == text
    assert plain[0].pieces != varied[0].pieces and plain[4].pieces is None and plain[5].pieces == []
    assert encode_and_decode(empty, model).count() == 0


def test_long_words_have_the_same_pieces_either_way():
    model, chance = default_model(), random.Random(8)
    texts = pa.array([" " + "".join(chance.choice("aeinrst日é") for _ in range(size)) for size in (60, 70, 300, 2_100)])
    data, offsets = text_buffer(texts)
    spans = SpanHasher(data)
    keys = spans(offsets[:-1], offsets[1:])
    for dropout in (0.0, 0.2):
        ways = [cut_stretches(model, data, spans, keys, offsets[:-1], offsets[1:], dropout, long) for long in (10, 5_000)]
        assert all((a == b).all() for a, b in zip(*ways, strict=True))


def test_equal_words_get_many_segmentations(spark):
    model = default_model()
    docs = spark.createDataFrame([(1, " ".join(["international"] * 500))], "doc_id long, text string")
    row = encode_and_decode(docs, model, dropout=0.3).first()
    words, ids = set(), []
    for piece in row.pieces:
        if ids and model.data[model.offsets[piece]] == 32:
            words.add(tuple(ids))
            ids = []
        ids.append(piece)
    assert row.decoded == " ".join(["international"] * 500) and len(words) > 4


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = (
        "<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li><a href='/'>Home</a></ul></nav>"
        "<article><h1>Head &amp; line</h1><p><b>First  part.<br>More<p>Second\npart.</p></article><div class='comments'><p>Nice</p></div>"
    )
    pages = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x")], "page_id long, url string, html string, text string")
    found = {row.page_id: (row.text, row.n_chars) for row in extract_main_text(fit_pages(pages), pages).collect()}
    text = "Head & line First part. More Second part."
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}
    assert extract_main_text(fit_pages(pages.limit(0)), pages.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<article><script>var s='<style>a{}</style>'; track();</script><p>Kept text</article>", "Kept text"),
        ("<article><svg><title>icon</title><text>drawn</text></svg><p>Kept text</article>", "Kept text"),
        ("<article><p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn></math> be</article>", "Let x=1 be"),
        ("<article class='post comments-open has-sidebar'><h1>Head</h1><p>Kept text</article>", "Head Kept text"),
        ("<article><p>Kept text</p><div class='comment-list'><p>Nice</p></div></article><div class='siteFooter'>Legal</div>", "Kept text"),
    ],
)
def test_main_text_of_odd_markup(page, text):
    """With the prior counts alone; the pages are made up for the test."""
    content = {name: NEVER for name in OTHER_NAMES} | {name: ARTICLE for name in CONTENT_NAMES}
    assert main_text(PageModel({}, content), page) == text


def test_held_out_quarter(spark):
    from tablelab.llm.held_out import held_out

    found = spark.range(50).select("id", held_out("id").alias("out")).collect()
    assert all(row.out == (zlib.crc32(str(row.id).encode()) % 4 == 2) for row in found)
